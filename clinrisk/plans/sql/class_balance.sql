-- Rows, positives, negatives and positive rate of the admission sepsis label.
WITH sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
  WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
),
lab AS (
  SELECT CASE WHEN s.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS y
  FROM admissions a LEFT JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
)
SELECT count(*) AS rows, count(*) FILTER (WHERE y = 1) AS positives, count(*) FILTER (WHERE y = 0) AS negatives,
  (count(*) FILTER (WHERE y = 1))::DOUBLE / count(*) AS positive_rate
FROM lab
