-- The standard cohort catalog as rows (family, cohort, kind, lo, hi), one per term.
-- kind: exact (code = lo), prefix (code starts with lo), range (lo <= code < hi),
-- row_prefix (code of the joined outer cause line starts with lo).
cohort_terms(family, cohort, kind, lo, hi) AS (VALUES
  ('hospital', 'I20_stac_pd', 'exact', 'I20.0', NULL),
  ('hospital', 'I21_stac_pd', 'prefix', 'I21', NULL),
  ('hospital', 'I22_stac_pd', 'prefix', 'I22', NULL),
  ('hospital', 'I24_stac_pd', 'prefix', 'I24', NULL),
  ('hospital', 'I60-I66_stac_pd', 'range', 'I60%', 'I67'),
  ('hospital', 'I63,I65,I66_stac_pd', 'prefix', 'I63', NULL),
  ('hospital', 'I63,I65,I66_stac_pd', 'row_prefix', 'I65', NULL),
  ('hospital', 'I63,I65,I66_stac_pd', 'row_prefix', 'I66', NULL),
  ('hospital', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I60', NULL),
  ('hospital', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I61', NULL),
  ('hospital', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I62', NULL),
  ('hospital', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I64', NULL),
  ('hospital', 'J00-J98_stac_pd', 'range', 'J00%', 'J99'),
  ('hospital', 'J12-J16,J18_stac_pd', 'range', 'J12%', 'J17'),
  ('hospital', 'J12-J16,J18_stac_pd', 'prefix', 'J18', NULL),
  ('hospital', 'J44,J47_stac_pd', 'prefix', 'J44', NULL),
  ('hospital', 'J44,J47_stac_pd', 'prefix', 'J47', NULL),
  ('hospital', 'J45,J46_stac_pd', 'prefix', 'J45', NULL),
  ('hospital', 'J45,J46_stac_pd', 'prefix', 'J46', NULL),
  ('hospital', 'K00-K92_stac_pd', 'range', 'K00%', 'K93'),
  ('hospital', 'K25-K26_stac_pd', 'range', 'K25%', 'K27'),
  ('hospital', 'K70-K76_stac_pd', 'range', 'K70%', 'K77'),
  ('hospital', 'K85-K86_stac_pd', 'range', 'K85%', 'K87'),
  ('working_age', 'C00-C98_trud_pd', 'range', 'C00%', 'C98'),
  ('working_age', 'C44_trud_pd', 'prefix', 'C44', NULL),
  ('working_age', 'I20-I25_trud_pd', 'range', 'I20%', 'I26'),
  ('working_age', 'I21_stac_pd', 'prefix', 'I21', NULL),
  ('working_age', 'I22_stac_pd', 'prefix', 'I22', NULL),
  ('working_age', 'I24_stac_pd', 'prefix', 'I24', NULL),
  ('working_age', 'I60-I66_stac_pd', 'range', 'I60%', 'I67'),
  ('working_age', 'I60-I70_trud_pd', 'range', 'I60%', 'I70'),
  ('working_age', 'I63,I65,I66_stac_pd', 'prefix', 'I63', NULL),
  ('working_age', 'I63,I65,I66_stac_pd', 'row_prefix', 'I65', NULL),
  ('working_age', 'I63,I65,I66_stac_pd', 'row_prefix', 'I66', NULL),
  ('working_age', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I60', NULL),
  ('working_age', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I61', NULL),
  ('working_age', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I62', NULL),
  ('working_age', 'I60,I61,I62,I64_stac_pd', 'prefix', 'I64', NULL),
  ('working_age', 'J12-J16,J18_stac_pd', 'range', 'J12%', 'J17'),
  ('working_age', 'J12-J16,J18_stac_pd', 'prefix', 'J18', NULL),
  ('working_age', 'J44,J47_stac_pd', 'prefix', 'J44', NULL),
  ('working_age', 'J44,J47_stac_pd', 'prefix', 'J47', NULL),
  ('working_age', 'J45,J46_stac_pd', 'prefix', 'J45', NULL),
  ('working_age', 'J45,J46_stac_pd', 'prefix', 'J46', NULL),
  ('working_age', 'K00-K92_stac_pd', 'range', 'K00%', 'K93'),
  ('working_age', 'K25-K26_stac_pd', 'range', 'K25%', 'K27'),
  ('working_age', 'K70-K76_stac_pd', 'range', 'K70%', 'K77'),
  ('working_age', 'K85-K86_stac_pd', 'range', 'K85%', 'K87')
)
