-- Patients with birth year, gender code and whole-year age at the reference date.
SELECT subject_id, gender,
  CASE WHEN gender = 'M' THEN 1 WHEN gender = 'F' THEN 0 END AS gender_code,
  year(dob) AS birth_year, CAST(CASE WHEN TIMESTAMP '2136-01-01 00:00:00' >= dob THEN (year(TIMESTAMP '2136-01-01 00:00:00') - year(dob)) - (CASE WHEN strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') < strftime(dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(dob) - year(TIMESTAMP '2136-01-01 00:00:00')) - (CASE WHEN strftime(dob, '%m%d%H%M%S%f') < strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age
FROM patients
