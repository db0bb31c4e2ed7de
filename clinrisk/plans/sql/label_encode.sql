-- Sorted-order integer codes for gender, admission type, ethnicity and first care unit.
WITH fu AS (SELECT hadm_id, arg_min(first_careunit, (intime, icustay_id)) AS first_careunit FROM icustays GROUP BY hadm_id),
f AS (
  SELECT a.hadm_id, coalesce(p.gender, 'Unknown') AS gender, coalesce(a.admission_type, 'Unknown') AS admission_type,
    coalesce(a.ethnicity, 'Unknown') AS ethnicity, coalesce(fu.first_careunit, 'Unknown') AS first_careunit
  FROM admissions a LEFT JOIN patients p ON p.subject_id = a.subject_id LEFT JOIN fu ON fu.hadm_id = a.hadm_id
),
c_gender AS (SELECT gender, (row_number() OVER (ORDER BY gender) - 1)::INTEGER AS k FROM (SELECT DISTINCT gender FROM f)), c_admission_type AS (SELECT admission_type, (row_number() OVER (ORDER BY admission_type) - 1)::INTEGER AS k FROM (SELECT DISTINCT admission_type FROM f)), c_ethnicity AS (SELECT ethnicity, (row_number() OVER (ORDER BY ethnicity) - 1)::INTEGER AS k FROM (SELECT DISTINCT ethnicity FROM f)), c_first_careunit AS (SELECT first_careunit, (row_number() OVER (ORDER BY first_careunit) - 1)::INTEGER AS k FROM (SELECT DISTINCT first_careunit FROM f))
SELECT f.hadm_id, c_gender.k AS gender_encoded, c_admission_type.k AS admission_type_encoded, c_ethnicity.k AS ethnicity_encoded, c_first_careunit.k AS first_careunit_encoded
FROM f JOIN c_gender ON c_gender.gender = f.gender JOIN c_admission_type ON c_admission_type.admission_type = f.admission_type JOIN c_ethnicity ON c_ethnicity.ethnicity = f.ethnicity JOIN c_first_careunit ON c_first_careunit.first_careunit = f.first_careunit
