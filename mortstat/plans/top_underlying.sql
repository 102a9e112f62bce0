-- Ten most frequent underlying categories of death per year.
WITH @underlying,
counts AS (
  SELECT year(c.died_at) AS year, u.underlying AS category, count(*) AS certificates
  FROM underlying u JOIN certificates c ON c.cert_id = u.cert_id WHERE c.kind = 2 AND c.died_at IS NOT NULL GROUP BY ALL
)
SELECT year, CAST(rank AS INTEGER) AS rank, category, certificates FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY certificates DESC, category) AS rank FROM counts
) WHERE rank <= 10
