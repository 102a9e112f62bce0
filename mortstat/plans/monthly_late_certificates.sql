-- Certificates per month of death (2018-2024) issued after that month closed.
WITH months AS (SELECT CAST(range AS DATE) AS month FROM range(DATE '2018-01-01', DATE '2025-01-01', INTERVAL 1 MONTH)),
k AS (
  SELECT CAST(date_trunc('month', died_at) AS DATE) AS month, count(*) AS n,
    count(*) FILTER (WHERE CAST(issued_at AS DATE) >= CAST(date_trunc('month', died_at) + INTERVAL 1 MONTH AS DATE)) AS late
  FROM certificates WHERE kind = 2 GROUP BY ALL
)
SELECT m.month, coalesce(k.n, 0) AS certificates, coalesce(k.late, 0) AS late, CASE WHEN coalesce(k.n, 0) > 0 THEN k.late / k.n END AS late_share
FROM months m LEFT JOIN k ON k.month = m.month
