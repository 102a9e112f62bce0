-- Per certifying facility (null is one group) and year of death: kind 2 certificates, those with an
-- underlying category, and those whose underlying category is in R00-R99 (ill-defined causes).
WITH @underlying
SELECT c.facility_id, CAST(year(c.died_at) AS INTEGER) AS year, count(*) AS certificates,
       count(u.underlying) AS with_underlying,
       count(*) FILTER (WHERE u.underlying BETWEEN 'R00' AND 'R99' AND length(u.underlying) = 3) AS ill_defined,
       count(*) FILTER (WHERE u.underlying BETWEEN 'R00' AND 'R99' AND length(u.underlying) = 3) / count(*) AS ill_defined_share
FROM certificates c LEFT JOIN underlying u ON u.cert_id = c.cert_id
WHERE c.kind = 2 AND c.died_at IS NOT NULL
GROUP BY ALL
