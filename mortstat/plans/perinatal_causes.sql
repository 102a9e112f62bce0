-- Perinatal (kind 3) certificates with a known death time per year and underlying category,
-- the maternal-factor flag (P00-P04) and the share of the year's perinatal certificates.
WITH @underlying,
counts AS (
  SELECT CAST(year(c.died_at) AS INTEGER) AS year, u.underlying AS category, count(*) AS certificates
  FROM certificates c LEFT JOIN underlying u ON u.cert_id = c.cert_id
  WHERE c.kind = 3 AND c.died_at IS NOT NULL
  GROUP BY ALL
)
SELECT year, category,
       coalesce(category BETWEEN 'P00' AND 'P04' AND length(category) = 3, false) AS maternal_factor,
       certificates, certificates / sum(certificates) OVER (PARTITION BY year) AS share_of_year
FROM counts
