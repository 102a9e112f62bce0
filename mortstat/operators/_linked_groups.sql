-- Connected components of certificates linked by person id or by name and birth date:
-- person_group(cert_id, group_id, group_size). Include after WITH RECURSIVE.
keys AS (
  SELECT cert_id, 'p:' || CAST(person_id AS VARCHAR) AS k FROM certificates WHERE person_id IS NOT NULL
  UNION ALL
  SELECT cert_id, 'n:' || replace(upper(trim(surname)), 'Ё', 'Е') || '|' || replace(upper(trim(first_name)), 'Ё', 'Е') || '|'
         || replace(upper(trim(patronymic)), 'Ё', 'Е') || '|' || CAST(CAST(born_at AS DATE) AS VARCHAR)
  FROM certificates WHERE surname IS NOT NULL AND first_name IS NOT NULL AND patronymic IS NOT NULL AND born_at IS NOT NULL
),
edges AS (SELECT DISTINCT a.cert_id AS src, b.cert_id AS dst FROM keys a JOIN keys b ON a.k = b.k),
reach(src, dst) AS (
  SELECT cert_id, cert_id FROM certificates
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
person_group AS (SELECT src AS cert_id, min(dst) AS group_id, count(*) AS group_size FROM reach GROUP BY src)
