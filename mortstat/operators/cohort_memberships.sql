-- Every certificate's cohorts in both catalogs, with the outer-row flag.
WITH @cohort_terms, @cohort_members
SELECT family, cohort, cert_id, only_outer FROM members
