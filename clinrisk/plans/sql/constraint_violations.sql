-- Key, uniqueness, not-null and reference violations.
SELECT 'primary_key' AS check, 'patients' AS table_name, 'subject_id' AS column_name, subject_id::BIGINT AS key_value, count(*) AS violations FROM patients WHERE subject_id IS NOT NULL GROUP BY subject_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'admissions' AS table_name, 'hadm_id' AS column_name, hadm_id::BIGINT AS key_value, count(*) AS violations FROM admissions WHERE hadm_id IS NOT NULL GROUP BY hadm_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'icustays' AS table_name, 'icustay_id' AS column_name, icustay_id::BIGINT AS key_value, count(*) AS violations FROM icustays WHERE icustay_id IS NOT NULL GROUP BY icustay_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'chartevents' AS table_name, 'row_id' AS column_name, row_id::BIGINT AS key_value, count(*) AS violations FROM chartevents WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'labevents' AS table_name, 'row_id' AS column_name, row_id::BIGINT AS key_value, count(*) AS violations FROM labevents WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'noteevents' AS table_name, 'row_id' AS column_name, row_id::BIGINT AS key_value, count(*) AS violations FROM noteevents WHERE row_id IS NOT NULL GROUP BY row_id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'predictions' AS table_name, 'id' AS column_name, id::BIGINT AS key_value, count(*) AS violations FROM predictions WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'primary_key' AS check, 'alert_log' AS table_name, 'log_id' AS column_name, log_id::BIGINT AS key_value, count(*) AS violations FROM alert_log WHERE log_id IS NOT NULL GROUP BY log_id HAVING count(*) > 1
UNION ALL
SELECT 'not_null', 'admissions', 'admittime', NULL::BIGINT, count(*) FROM admissions WHERE admittime IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null', 'chartevents', 'charttime', NULL::BIGINT, count(*) FROM chartevents WHERE charttime IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'not_null', 'predictions', 'risk_probability', NULL::BIGINT, count(*) FROM predictions WHERE risk_probability IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'foreign_key', 'admissions', 'subject_id', subject_id::BIGINT, count(*) FROM admissions WHERE subject_id IS NOT NULL AND subject_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL) GROUP BY subject_id
UNION ALL
SELECT 'foreign_key', 'icustays', 'hadm_id', hadm_id::BIGINT, count(*) FROM icustays WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY hadm_id
UNION ALL
SELECT 'foreign_key', 'diagnoses_icd', 'hadm_id', hadm_id::BIGINT, count(*) FROM diagnoses_icd WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY hadm_id
UNION ALL
SELECT 'foreign_key', 'noteevents', 'hadm_id', hadm_id::BIGINT, count(*) FROM noteevents WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY hadm_id
UNION ALL
SELECT 'foreign_key', 'labevents', 'hadm_id', hadm_id::BIGINT, count(*) FROM labevents WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY hadm_id
UNION ALL
SELECT 'foreign_key', 'chartevents', 'hadm_id', hadm_id::BIGINT, count(*) FROM chartevents WHERE hadm_id IS NOT NULL AND hadm_id NOT IN (SELECT hadm_id FROM admissions WHERE hadm_id IS NOT NULL) GROUP BY hadm_id
UNION ALL
SELECT 'foreign_key', 'chartevents', 'itemid', itemid::BIGINT, count(*) FROM chartevents WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT itemid FROM d_items WHERE itemid IS NOT NULL) GROUP BY itemid
UNION ALL
SELECT 'foreign_key', 'labevents', 'itemid', itemid::BIGINT, count(*) FROM labevents WHERE itemid IS NOT NULL AND itemid NOT IN (SELECT itemid FROM d_labitems WHERE itemid IS NOT NULL) GROUP BY itemid
UNION ALL
SELECT 'foreign_key', 'predictions', 'patient_id', patient_id::BIGINT, count(*) FROM predictions WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL) GROUP BY patient_id
