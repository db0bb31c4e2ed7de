-- Per patient: age at the reference date, latest admission, and whether any admission was sepsis-coded.
WITH latest AS (
  SELECT subject_id, arg_max(hadm_id, (admittime, hadm_id)) AS latest_hadm_id,
    max(admittime) AS latest_admittime,
    arg_max_null(admission_type, (admittime, hadm_id, admission_type IS NOT NULL, admission_type)) AS latest_admission_type
  FROM admissions GROUP BY subject_id
),
sep AS (
  SELECT DISTINCT a.subject_id FROM admissions a
  JOIN diagnoses_icd d ON d.subject_id = a.subject_id AND d.hadm_id = a.hadm_id
  WHERE upper(regexp_replace(d.icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
)
SELECT p.subject_id, p.gender, CAST(CASE WHEN TIMESTAMP '2136-01-01 00:00:00' >= p.dob THEN (year(TIMESTAMP '2136-01-01 00:00:00') - year(p.dob)) - (CASE WHEN strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(p.dob) - year(TIMESTAMP '2136-01-01 00:00:00')) - (CASE WHEN strftime(p.dob, '%m%d%H%M%S%f') < strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age, l.latest_hadm_id, l.latest_admittime,
  l.latest_admission_type, CASE WHEN s.subject_id IS NOT NULL THEN 1 ELSE 0 END AS ever_sepsis
FROM patients p LEFT JOIN latest l ON l.subject_id = p.subject_id LEFT JOIN sep s ON s.subject_id = p.subject_id
