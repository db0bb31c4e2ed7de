-- Per admission: age from whole days clipped to 18-100, stay length in whole days, type flags.
WITH j AS (
  SELECT a.hadm_id, a.subject_id, a.admission_type,
    floor(((epoch_us(a.admittime) - epoch_us(p.dob)) // 1000000) / 86400) / 365.25 AS age,
    floor(((epoch_us(a.dischtime) - epoch_us(a.admittime)) // 1000000) / 86400) AS los
  FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
)
SELECT hadm_id, subject_id, CASE WHEN age IS NULL THEN NULL ELSE least(greatest(age, 18.0), 100.0) END AS age,
  CAST(los AS BIGINT) AS los_days,
  CASE WHEN admission_type = 'EMERGENCY' THEN 1 ELSE 0 END AS is_emergency,
  CASE WHEN admission_type = 'URGENT' THEN 1 ELSE 0 END AS is_urgent,
  CASE WHEN admission_type = 'ELECTIVE' THEN 1 ELSE 0 END AS is_elective
FROM j
