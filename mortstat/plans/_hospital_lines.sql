-- In-hospital deaths of the certificates cf per hospital cohort, written the register's way:
-- one wide left join per cohort (causes x place x facility x clinics x
-- hospitals of death), a correlated EXISTS on the cohort terms, then GROUP BY.
cohorts AS (SELECT DISTINCT family, cohort FROM cohort_terms WHERE family = 'hospital'),
fatal AS (
  SELECT pc.person_id, nullif(f.full_name, '') AS name
  FROM hospital_stays hs
  JOIN patient_cards pc ON pc.card_id = hs.card_id
  LEFT JOIN facilities f ON f.facility_id = hs.facility_id
  WHERE hs.outcome_id = 92094160 AND pc.person_id IS NOT NULL
),
wide AS (
  SELECT k.cohort, cf.*, cc.slot, cc.icd AS cc_icd,
         nullif(cc.disease, '') AS disease, nullif(cc.period, '') AS period, nullif(cc.icd, '') AS icd,
         dc.place, nullif(lpu.full_name, '') AS facility_name,
         nullif(ar.clinic_name, '') AS clinic_name,
         CASE WHEN k.cohort IN ('I20_stac_pd', 'I21_stac_pd', 'I22_stac_pd', 'I24_stac_pd') THEN dhh.name END AS death_facility_name,
         (SELECT a.short_text FROM addresses a
           WHERE a.person_id = cf.person_id AND cf.died_at IS NOT NULL AND a.is_actual = 0
             AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(cf.died_at AS DATE))
             AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(cf.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.short_text DESC NULLS LAST LIMIT 1) AS registered_address,
         (SELECT a.full_text FROM addresses a
           WHERE a.person_id = cf.person_id AND cf.died_at IS NOT NULL AND a.is_actual = 1
             AND (a.begin_at IS NULL OR CAST(a.begin_at AS DATE) <= CAST(cf.died_at AS DATE))
             AND (a.end_at IS NULL OR CAST(a.end_at AS DATE) >= CAST(cf.died_at AS DATE))
           ORDER BY a.begin_at DESC NULLS LAST, a.full_text DESC NULLS LAST LIMIT 1) AS actual_address
  FROM cohorts k
  JOIN cf ON TRUE
  LEFT JOIN causes cc ON cc.cert_id = cf.cert_id
  LEFT JOIN death_details dc ON dc.cert_id = cf.cert_id
  LEFT JOIN facilities lpu ON lpu.facility_id = cf.facility_id
  LEFT JOIN registrations ar ON ar.person_id = cf.person_id
       AND (ar.end_at IS NULL OR CAST(ar.end_at AS DATE) BETWEEN CAST(cf.died_at AS DATE) - 5 AND DATE '2025-08-15')
       AND ar.begin_at < cf.died_at AND ar.purpose_id IN (100961856, 100961855, 113772191)
  LEFT JOIN fatal dhh ON dhh.person_id = cf.person_id
  WHERE dc.place = '3'
    AND EXISTS (
      SELECT 1 FROM causes cc1 JOIN cohort_terms t ON t.family = k.family AND t.cohort = k.cohort
      WHERE cc1.cert_id = cf.cert_id AND cc1.slot IN (1, 2, 3)
        AND CASE t.kind
              WHEN 'exact' THEN cc1.icd = t.lo
              WHEN 'prefix' THEN starts_with(cc1.icd, t.lo)
              WHEN 'range' THEN cc1.icd >= t.lo AND cc1.icd < t.hi
              WHEN 'row_prefix' THEN starts_with(cc.icd, t.lo)
            END)
)
SELECT cohort, facility_name, nullif(cert_number, '') AS cert_number, strftime(issued_at, '%d.%m.%Y') AS issue_date,
       nullif(status, '') AS status, CASE WHEN sex = 0 THEN 2 ELSE 1 END AS sex_code,
       strftime(born_at, '%d.%m.%Y') AS birth_date, strftime(died_at, '%d.%m.%Y') AS death_date, stored_age AS age,
       nullif(surname, '') AS surname, nullif(first_name, '') AS first_name, nullif(patronymic, '') AS patronymic, place,
       max(CASE WHEN slot = 1 THEN disease END) AS disease_1, max(CASE WHEN slot = 1 THEN period END) AS period_1, max(CASE WHEN slot = 1 THEN icd END) AS icd_1,
       max(CASE WHEN slot = 2 THEN disease END) AS disease_2, max(CASE WHEN slot = 2 THEN period END) AS period_2, max(CASE WHEN slot = 2 THEN icd END) AS icd_2,
       max(CASE WHEN slot = 3 THEN disease END) AS disease_3, max(CASE WHEN slot = 3 THEN period END) AS period_3, max(CASE WHEN slot = 3 THEN icd END) AS icd_3,
       max(CASE WHEN slot = 4 THEN disease END) AS disease_4, max(CASE WHEN slot = 4 THEN period END) AS period_4, max(CASE WHEN slot = 4 THEN icd END) AS icd_4,
       max(CASE WHEN slot = 5 THEN disease END) AS disease_5, max(CASE WHEN slot = 5 THEN period END) AS period_5, max(CASE WHEN slot = 5 THEN icd END) AS icd_5,
       nullif(registered_address, '') AS registered_address, nullif(actual_address, '') AS actual_address, clinic_name, death_facility_name
FROM wide
GROUP BY cohort, facility_name, nullif(cert_number, ''), issued_at, nullif(status, ''), CASE WHEN sex = 0 THEN 2 ELSE 1 END, born_at, died_at, stored_age,
         nullif(surname, ''), nullif(first_name, ''), nullif(patronymic, ''), place, nullif(registered_address, ''), nullif(actual_address, ''), clinic_name, death_facility_name
