-- One row per distinct cohort name and member certificate (both catalogs).
cohort_of AS (SELECT DISTINCT cohort, cert_id FROM members)
