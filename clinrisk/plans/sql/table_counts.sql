-- Stored row count of each hospital source table.
SELECT 'patients' AS table_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'admissions', count(*) FROM admissions
UNION ALL SELECT 'icustays', count(*) FROM icustays
UNION ALL SELECT 'diagnoses_icd', count(*) FROM diagnoses_icd
UNION ALL SELECT 'chartevents', count(*) FROM chartevents
UNION ALL SELECT 'labevents', count(*) FROM labevents
UNION ALL SELECT 'd_items', count(*) FROM d_items
