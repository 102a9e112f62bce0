-- Both 2023 batches with the catalog's slips fixed, one row per family, cohort, segment and certificate.
WITH @cohort_terms,
fixed_terms AS (
  SELECT family, cohort, CASE kind WHEN 'row_prefix' THEN 'prefix' ELSE kind END AS kind, replace(lo, '%', '') AS lo, hi FROM cohort_terms
),
cohorts AS (SELECT DISTINCT family, cohort FROM fixed_terms),
cf AS (
  SELECT c.*, CAST(year(died_at) - year(born_at)
      - CASE WHEN month(died_at) < month(born_at) OR (month(died_at) = month(born_at) AND day(died_at) < day(born_at)) THEN 1 ELSE 0 END AS INTEGER) AS fy
  FROM certificates c WHERE kind = 2 AND CAST(died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
),
mem AS (
  SELECT DISTINCT k.family, k.cohort, cf.cert_id,
    CASE WHEN k.family = 'working_age' THEN CASE WHEN cf.sex = 1 AND cf.fy >= 16 AND cf.fy < 60 THEN 'men' WHEN cf.sex = 0 AND cf.fy >= 16 AND cf.fy < 55 THEN 'women' END END AS segment
  FROM cohorts k JOIN cf ON TRUE
  WHERE EXISTS (SELECT 1 FROM causes cc1 JOIN fixed_terms t ON t.family = k.family AND t.cohort = k.cohort
                WHERE cc1.cert_id = cf.cert_id AND cc1.slot IN (1, 2, 3)
                  AND ((t.kind = 'exact' AND cc1.icd = t.lo) OR (t.kind = 'prefix' AND starts_with(cc1.icd, t.lo))
                       OR (t.kind = 'range' AND cc1.icd >= t.lo AND cc1.icd < t.hi)))
),
kept AS (
  SELECT * FROM mem
  WHERE (family = 'hospital' AND cert_id IN (SELECT cert_id FROM death_details WHERE place = '3'))
     OR (family = 'working_age' AND segment IS NOT NULL)
),
piv AS (
  SELECT cert_id,
    max(CASE WHEN slot = 1 THEN nullif(disease, '') END) AS disease_1, max(CASE WHEN slot = 1 THEN nullif(period, '') END) AS period_1, max(CASE WHEN slot = 1 THEN nullif(icd, '') END) AS icd_1,
    max(CASE WHEN slot = 2 THEN nullif(disease, '') END) AS disease_2, max(CASE WHEN slot = 2 THEN nullif(period, '') END) AS period_2, max(CASE WHEN slot = 2 THEN nullif(icd, '') END) AS icd_2,
    max(CASE WHEN slot = 3 THEN nullif(disease, '') END) AS disease_3, max(CASE WHEN slot = 3 THEN nullif(period, '') END) AS period_3, max(CASE WHEN slot = 3 THEN nullif(icd, '') END) AS icd_3,
    max(CASE WHEN slot = 4 THEN nullif(disease, '') END) AS disease_4, max(CASE WHEN slot = 4 THEN nullif(period, '') END) AS period_4, max(CASE WHEN slot = 4 THEN nullif(icd, '') END) AS icd_4,
    max(CASE WHEN slot = 5 THEN nullif(disease, '') END) AS disease_5, max(CASE WHEN slot = 5 THEN nullif(period, '') END) AS period_5, max(CASE WHEN slot = 5 THEN nullif(icd, '') END) AS icd_5
  FROM causes GROUP BY cert_id
)
SELECT k.family, k.cohort, k.segment, k.cert_id,
  nullif(f.full_name, '') AS facility_name, nullif(cf.cert_number, '') AS cert_number, strftime(cf.issued_at, '%d.%m.%Y') AS issue_date,
  nullif(cf.status, '') AS status, CASE WHEN cf.sex = 0 THEN 2 ELSE 1 END AS sex_code,
  strftime(cf.born_at, '%d.%m.%Y') AS birth_date, strftime(cf.died_at, '%d.%m.%Y') AS death_date, cf.stored_age AS age,
  nullif(cf.surname, '') AS surname, nullif(cf.first_name, '') AS first_name, nullif(cf.patronymic, '') AS patronymic,
  CASE WHEN k.family = 'hospital' THEN '3' ELSE (SELECT max(nullif(d.place, '')) FROM death_details d WHERE d.cert_id = k.cert_id) END AS place,
  p.disease_1, p.period_1, p.icd_1, p.disease_2, p.period_2, p.icd_2, p.disease_3, p.period_3, p.icd_3,
  p.disease_4, p.period_4, p.icd_4, p.disease_5, p.period_5, p.icd_5,
  nullif((SELECT a.short_text FROM addresses a WHERE a.person_id = cf.person_id AND a.is_actual = 0
           AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(cf.died_at AS DATE))
           AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(cf.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.short_text DESC NULLS LAST LIMIT 1), '') AS registered_address,
  nullif((SELECT a.full_text FROM addresses a WHERE a.person_id = cf.person_id AND a.is_actual = 1
           AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(cf.died_at AS DATE))
           AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(cf.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.full_text DESC NULLS LAST LIMIT 1), '') AS actual_address,
  (SELECT max(nullif(r.clinic_name, '')) FROM registrations r WHERE r.person_id = cf.person_id
     AND r.purpose_id IN (100961856, 100961855, 113772191) AND r.begin_at < cf.died_at
     AND (r.end_at IS NULL OR CAST(r.end_at AS DATE) BETWEEN CAST(cf.died_at AS DATE) - 5 AND DATE '2025-08-15')) AS clinic_name,
  CASE WHEN k.cohort IN ('I20_stac_pd', 'I21_stac_pd', 'I22_stac_pd', 'I24_stac_pd') THEN
    (SELECT max(nullif(fa.full_name, '')) FROM patient_cards pc JOIN hospital_stays hs ON hs.card_id = pc.card_id AND hs.outcome_id = 92094160
       LEFT JOIN facilities fa ON fa.facility_id = hs.facility_id WHERE pc.person_id = cf.person_id) END AS death_facility_name
FROM kept k JOIN cf ON cf.cert_id = k.cert_id
LEFT JOIN facilities f ON f.facility_id = cf.facility_id
LEFT JOIN piv p ON p.cert_id = k.cert_id
