-- Certificates mentioning each category against certificates with it as underlying cause, per year.
WITH @underlying,
d AS (SELECT cert_id, year(died_at) AS year FROM certificates WHERE kind = 2 AND died_at IS NOT NULL),
mention AS (
  SELECT d.year, x.category, count(*) AS mentions FROM (
    SELECT DISTINCT cert_id, substr(upper(trim(icd)), 1, 3) AS category FROM causes
    WHERE slot BETWEEN 1 AND 5 AND icd IS NOT NULL AND trim(icd) <> ''
  ) x JOIN d ON d.cert_id = x.cert_id GROUP BY ALL
),
under AS (SELECT d.year, u.underlying AS category, count(*) AS n FROM underlying u JOIN d ON d.cert_id = u.cert_id GROUP BY ALL)
SELECT m.year, m.category, m.mentions, coalesce(u.n, 0) AS underlying, CASE WHEN coalesce(u.n, 0) > 0 THEN m.mentions / u.n END AS ratio
FROM mention m LEFT JOIN under u ON u.year = m.year AND u.category = m.category
