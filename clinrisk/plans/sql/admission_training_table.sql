-- One row per admission: demographics, label-matched vital and lab means with defaults,
-- qSOFA, SIRS and the sepsis diagnosis label.
WITH vagg AS (
  SELECT v.hadm_id,
    avg(CASE WHEN m.l LIKE '%heart rate%' THEN v.valuenum END) AS heart_rate,
    avg(CASE WHEN m.l LIKE '%temperature%' THEN v.valuenum END) AS temperature,
    avg(CASE WHEN m.l LIKE '%respiratory rate%' THEN v.valuenum END) AS respiratory_rate,
    avg(CASE WHEN m.l LIKE '%blood pressure%' AND m.l LIKE '%systolic%' THEN v.valuenum END) AS systolic_bp,
    avg(CASE WHEN m.l LIKE '%oxygen saturation%' THEN v.valuenum END) AS spo2
  FROM (SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM chartevents
        WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND valuenum > 0) v
  JOIN (SELECT itemid, lower(label) AS l FROM d_items
        WHERE lower(label) LIKE '%heart rate%' OR lower(label) LIKE '%temperature%'
           OR lower(label) LIKE '%respiratory rate%' OR (lower(label) LIKE '%blood pressure%' AND lower(label) LIKE '%systolic%')
           OR lower(label) LIKE '%oxygen saturation%') m ON m.itemid = v.itemid
  GROUP BY v.hadm_id
),
lagg AS (
  SELECT v.hadm_id,
    avg(CASE WHEN m.l LIKE '%white blood cell%' THEN v.valuenum END) AS wbc,
    avg(CASE WHEN m.l LIKE '%lactate%' THEN v.valuenum END) AS lactate,
    avg(CASE WHEN m.l LIKE '%creatinine%' THEN v.valuenum END) AS creatinine
  FROM (SELECT hadm_id, itemid, valuenum FROM labevents
        WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND valuenum > 0) v
  JOIN (SELECT itemid, lower(label) AS l FROM d_labitems
        WHERE lower(label) LIKE '%white blood cell%' OR lower(label) LIKE '%lactate%' OR lower(label) LIKE '%creatinine%') m
    ON m.itemid = v.itemid
  GROUP BY v.hadm_id
),
sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
  WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
),
base AS (
  SELECT a.subject_id, a.hadm_id, p.gender, CAST(CASE WHEN a.admittime >= p.dob THEN (year(a.admittime) - year(p.dob)) - (CASE WHEN strftime(a.admittime, '%m%d%H%M%S%f') < strftime(p.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(p.dob) - year(a.admittime)) - (CASE WHEN strftime(p.dob, '%m%d%H%M%S%f') < strftime(a.admittime, '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age, a.ethnicity, a.admission_type,
    coalesce(v.heart_rate, 80.0) AS heart_rate, coalesce(v.temperature, 37.0) AS temperature, coalesce(v.respiratory_rate, 18.0) AS respiratory_rate, coalesce(v.systolic_bp, 120.0) AS systolic_bp, coalesce(v.spo2, 98.0) AS spo2, coalesce(l.wbc, 8.0) AS wbc, coalesce(l.lactate, 1.0) AS lactate, coalesce(l.creatinine, 0.9) AS creatinine,
    CASE WHEN s.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS sepsis_label
  FROM admissions a
  LEFT JOIN patients p ON p.subject_id = a.subject_id
  LEFT JOIN vagg v ON v.hadm_id = a.hadm_id
  LEFT JOIN lagg l ON l.hadm_id = a.hadm_id
  LEFT JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
)
SELECT *,
  (CASE WHEN respiratory_rate >= 22 THEN 1 ELSE 0 END) + (CASE WHEN systolic_bp <= 100 THEN 1 ELSE 0 END) AS qsofa_score,
  (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
    + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) AS sirs_score,
  CASE WHEN (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
    + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) >= 2
    THEN 1 ELSE 0 END AS meets_sirs
FROM base
