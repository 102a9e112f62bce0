-- Child rows without their parent, per child table.
SELECT 'causes' AS table_name, count(*) AS orphan_rows, count(DISTINCT cert_id) AS orphan_ids
FROM causes WHERE cert_id NOT IN (SELECT cert_id FROM certificates)
UNION ALL
SELECT 'death_details', count(*), count(DISTINCT cert_id) FROM death_details WHERE cert_id NOT IN (SELECT cert_id FROM certificates)
UNION ALL
SELECT 'hospital_stays', count(*), count(DISTINCT card_id) FROM hospital_stays WHERE card_id NOT IN (SELECT card_id FROM patient_cards)
