-- Deaths in groups of five or more: by category, the rest by letter, the rest of that by no cause.
WITH @full_years, @counted_deaths, @underlying,
c0 AS (SELECT c.*, underlying FROM counted c LEFT JOIN underlying USING (cert_id)),
c1 AS (SELECT *, count(*) OVER (PARTITION BY year, sex, band, underlying) AS n1 FROM c0),
c2 AS (SELECT *, count(*) OVER (PARTITION BY year, sex, band, underlying[1]) AS n2 FROM c1 WHERE n1 < 5),
c3 AS (SELECT *, count(*) OVER (PARTITION BY year, sex, band) AS n3 FROM c2 WHERE n2 < 5)
SELECT year, sex, band, 'category' AS level, underlying AS cause, count(*) AS deaths FROM c1 WHERE n1 >= 5 GROUP BY ALL
UNION ALL SELECT year, sex, band, 'letter', underlying[1], count(*) FROM c2 WHERE n2 >= 5 GROUP BY ALL
UNION ALL SELECT year, sex, band, 'all', NULL, count(*) FROM c3 WHERE n3 >= 5 GROUP BY ALL
