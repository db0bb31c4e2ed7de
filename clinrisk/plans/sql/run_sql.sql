-- Admissions for sepsis since 2132.
SELECT hadm_id, subject_id, admittime, diagnosis FROM admissions
WHERE diagnosis = 'SEPSIS' AND admittime >= TIMESTAMP '2132-01-01 00:00:00'
