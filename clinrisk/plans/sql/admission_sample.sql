-- The first 500 patients by id, then the first 500 of their admissions.
WITH firstp AS (SELECT subject_id, gender, dob FROM patients ORDER BY subject_id LIMIT 500)
SELECT a.subject_id, a.hadm_id, f.gender, f.dob, a.admittime
FROM admissions a JOIN firstp f ON f.subject_id = a.subject_id
ORDER BY a.subject_id, a.hadm_id LIMIT 500
