-- In-hospital deaths of 2023 per hospital cohort.
WITH @cohort_terms,
cf AS (
  SELECT * FROM certificates
  WHERE kind = 2 AND CAST(died_at AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
),
@hospital_lines
