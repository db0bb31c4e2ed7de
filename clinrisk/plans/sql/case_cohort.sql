-- Sepsis cases: one row per patient with a sepsis-coded admission, with in-hospital mortality.
WITH sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
  WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
),
cases AS (
  SELECT p.subject_id, p.gender, p.dob,
    max(CASE WHEN p.dod IS NOT NULL AND p.dod <= a.dischtime THEN 1 ELSE 0 END) AS mortality,
    1 AS has_sepsis
  FROM admissions a
  JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  JOIN patients p ON p.subject_id = a.subject_id
  GROUP BY p.subject_id, p.gender, p.dob
),
controls AS (
  SELECT p.subject_id, p.gender, p.dob, 0 AS mortality, 0 AS has_sepsis
  FROM patients p
  WHERE p.subject_id IN (SELECT subject_id FROM admissions)
    AND p.subject_id NOT IN (SELECT subject_id FROM cases)
)
SELECT subject_id, gender, dob, mortality, has_sepsis FROM cases
