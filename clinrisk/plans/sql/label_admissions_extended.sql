-- Admissions labelled with the extended septicemia codes, with gender and birth date.
WITH sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
  WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '0380', '0381', '0382', '0383', '0384', '03840', '03841', '03842',
    '03843', '03844', '03849', '0388', '0389', '78552', '99591', '99592')
)
SELECT a.subject_id, a.hadm_id, p.gender, p.dob, CASE WHEN s.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS has_sepsis
FROM admissions a
LEFT JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
LEFT JOIN patients p ON p.subject_id = a.subject_id
