-- Each certificate's cause lines spread into five slots; each cell its own maximum.
SELECT c.cert_id,
  max(CASE WHEN k.slot = 1 THEN nullif(k.disease, '') END) AS disease_1, max(CASE WHEN k.slot = 1 THEN nullif(k.period, '') END) AS period_1, max(CASE WHEN k.slot = 1 THEN nullif(k.icd, '') END) AS icd_1,
  max(CASE WHEN k.slot = 2 THEN nullif(k.disease, '') END) AS disease_2, max(CASE WHEN k.slot = 2 THEN nullif(k.period, '') END) AS period_2, max(CASE WHEN k.slot = 2 THEN nullif(k.icd, '') END) AS icd_2,
  max(CASE WHEN k.slot = 3 THEN nullif(k.disease, '') END) AS disease_3, max(CASE WHEN k.slot = 3 THEN nullif(k.period, '') END) AS period_3, max(CASE WHEN k.slot = 3 THEN nullif(k.icd, '') END) AS icd_3,
  max(CASE WHEN k.slot = 4 THEN nullif(k.disease, '') END) AS disease_4, max(CASE WHEN k.slot = 4 THEN nullif(k.period, '') END) AS period_4, max(CASE WHEN k.slot = 4 THEN nullif(k.icd, '') END) AS icd_4,
  max(CASE WHEN k.slot = 5 THEN nullif(k.disease, '') END) AS disease_5, max(CASE WHEN k.slot = 5 THEN nullif(k.period, '') END) AS period_5, max(CASE WHEN k.slot = 5 THEN nullif(k.icd, '') END) AS icd_5
FROM certificates c LEFT JOIN causes k ON k.cert_id = c.cert_id
GROUP BY c.cert_id
