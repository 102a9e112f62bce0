-- Hospital days in the last year of life of deaths of 2023, by listing every covered day.
WITH deaths AS (
  SELECT cert_id, person_id, CAST(died_at AS DATE) AS day FROM certificates WHERE kind = 2 AND year(died_at) = 2023
),
covered AS (
  SELECT d.cert_id, s.stay_id, s.admitted_at, s.facility_id,
    unnest(generate_series(CAST(s.admitted_at AS DATE),
      coalesce(CAST(s.discharged_at AS DATE), CASE WHEN outcome_id = 92094160 THEN d.day ELSE CAST(s.admitted_at AS DATE) END), INTERVAL 1 DAY)) AS on_day, d.day
  FROM deaths d JOIN patient_cards USING (person_id) JOIN hospital_stays s USING (card_id)
),
within AS (FROM covered WHERE on_day BETWEEN day - 364 AND day)
SELECT cert_id, person_id,
  (SELECT count(DISTINCT stay_id) FROM within w WHERE w.cert_id = d.cert_id) AS stays,
  (SELECT count(DISTINCT on_day) FROM within w WHERE w.cert_id = d.cert_id) AS hospital_days,
  (SELECT facility_id FROM within w WHERE w.cert_id = d.cert_id ORDER BY admitted_at DESC, stay_id DESC LIMIT 1) AS last_facility_id
FROM deaths d
