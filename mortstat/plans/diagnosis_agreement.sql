-- Final diagnosis of each fatal stay against the underlying cause of the death's certificate.
WITH @underlying,
matched AS (
  SELECT s.stay_id, s.facility_id, max(c.cert_id) AS cert_id
  FROM hospital_stays s JOIN patient_cards USING (card_id) JOIN certificates c USING (person_id)
  WHERE s.outcome_id = 92094160 AND c.kind = 2 AND CAST(c.died_at AS DATE) >= CAST(s.admitted_at AS DATE)
    AND (s.discharged_at IS NULL OR CAST(c.died_at AS DATE) <= CAST(s.discharged_at AS DATE))
  GROUP BY s.stay_id, s.facility_id
),
final AS (
  SELECT stay_id, substr(arg_max(upper(trim(icd)), diag_id), 1, 3) AS final_category
  FROM stay_diagnoses WHERE stage = 2 AND trim(icd) <> '' GROUP BY stay_id
)
SELECT stay_id, cert_id, facility_id, final_category, underlying AS underlying_category,
  CASE WHEN final_category = underlying THEN 'same' WHEN final_category[1] = underlying[1] THEN 'same_letter'
       WHEN final_category <> underlying THEN 'different' END AS agreement
FROM matched LEFT JOIN final USING (stay_id) LEFT JOIN underlying USING (cert_id)
