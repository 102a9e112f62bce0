-- Observed against expected deaths per year and municipality.
WITH @full_years, @counted_deaths,
norm AS (
  SELECT year, sex, band, persons, replace(upper(regexp_replace(regexp_replace(municipality, '\s+', ' ', 'g'), '^ | $', '', 'g')), 'Ё', 'Е') AS municipality
  FROM living WHERE sex IN (0, 1) AND band IS NOT NULL
),
known AS (FROM counted WHERE sex IS NOT NULL AND band IS NOT NULL),
placed AS (
  SELECT k.year, (
    SELECT replace(upper(regexp_replace(regexp_replace(split_part(full_text, ',', 3), '\s+', ' ', 'g'), '^ | $', '', 'g')), 'Ё', 'Е')
    FROM addresses a
    WHERE a.person_id = k.person_id AND is_actual IN (0, 1)
      AND (begin_at IS NULL OR CAST(begin_at AS DATE) <= CAST(died_at AS DATE)) AND (end_at IS NULL OR CAST(end_at AS DATE) >= CAST(died_at AS DATE))
    ORDER BY is_actual DESC, begin_at DESC NULLS LAST, addr_id DESC LIMIT 1) AS municipality
  FROM known k
),
rates AS (
  SELECT year, sex, band, (SELECT count(*) FROM known k WHERE k.year = n.year AND k.sex = n.sex AND k.band = n.band) / nullif(sum(persons), 0) AS rate
  FROM norm n GROUP BY year, sex, band
),
expected AS (
  SELECT year, municipality, sum(persons) AS persons, coalesce(sum(persons * rate), 0) AS expected
  FROM norm JOIN rates USING (year, sex, band) WHERE municipality <> '' GROUP BY year, municipality HAVING sum(persons) > 0
),
observed AS (SELECT year, municipality, count(*) AS n FROM placed GROUP BY ALL)
SELECT year, municipality, persons, coalesce(n, 0) AS observed, expected, coalesce(n, 0) / nullif(expected, 0) AS ratio
FROM expected LEFT JOIN observed USING (year, municipality)
