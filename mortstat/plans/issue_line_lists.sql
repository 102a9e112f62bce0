-- In-hospital deaths per hospital cohort on certificates issued in January 2018.
WITH @cohort_terms,
cf AS (
  SELECT * FROM certificates
  WHERE kind = 2 AND CAST(issued_at AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'
),
@hospital_lines
