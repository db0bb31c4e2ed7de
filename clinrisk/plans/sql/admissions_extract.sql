-- Admissions with their attributes and the patient's whole-year age at admission.
SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.admission_type, a.admission_location,
  a.discharge_location, a.insurance, a.language, a.religion, a.marital_status, a.ethnicity, a.diagnosis,
  CAST(CASE WHEN a.admittime >= p.dob THEN (year(a.admittime) - year(p.dob)) - (CASE WHEN strftime(a.admittime, '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(p.dob) - year(a.admittime)) - (CASE WHEN strftime(p.dob, '%m%d%H%M%S%f') < strftime(a.admittime, '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age
FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
