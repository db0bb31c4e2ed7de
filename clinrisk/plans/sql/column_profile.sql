-- Profile of each column of the admission training table before defaults.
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
    v.heart_rate AS heart_rate, v.temperature AS temperature, v.respiratory_rate AS respiratory_rate, v.systolic_bp AS systolic_bp, v.spo2 AS spo2, l.wbc AS wbc, l.lactate AS lactate, l.creatinine AS creatinine,
    CASE WHEN s.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS sepsis_label
  FROM admissions a
  LEFT JOIN patients p ON p.subject_id = a.subject_id
  LEFT JOIN vagg v ON v.hadm_id = a.hadm_id
  LEFT JOIN lagg l ON l.hadm_id = a.hadm_id
  LEFT JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
),
raw AS (
SELECT *,
  (CASE WHEN respiratory_rate >= 22 THEN 1 ELSE 0 END) + (CASE WHEN systolic_bp <= 100 THEN 1 ELSE 0 END) AS qsofa_score,
  (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
    + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) AS sirs_score,
  CASE WHEN (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
    + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) >= 2
    THEN 1 ELSE 0 END AS meets_sirs
FROM base
)
SELECT 'subject_id' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE subject_id IS NULL) AS missing, (count(*) FILTER (WHERE subject_id IS NULL))::DOUBLE / count(*) AS missing_share, median(subject_id::DOUBLE) AS median, count(DISTINCT round(subject_id::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'hadm_id' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE hadm_id IS NULL) AS missing, (count(*) FILTER (WHERE hadm_id IS NULL))::DOUBLE / count(*) AS missing_share, median(hadm_id::DOUBLE) AS median, count(DISTINCT round(hadm_id::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'gender' AS column_name, 'text' AS kind, count(*) FILTER (WHERE gender IS NULL) AS missing, (count(*) FILTER (WHERE gender IS NULL))::DOUBLE / count(*) AS missing_share, NULL::DOUBLE AS median, count(DISTINCT gender) AS distinct_values FROM raw
UNION ALL SELECT 'age' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE age IS NULL) AS missing, (count(*) FILTER (WHERE age IS NULL))::DOUBLE / count(*) AS missing_share, median(age::DOUBLE) AS median, count(DISTINCT round(age::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'ethnicity' AS column_name, 'text' AS kind, count(*) FILTER (WHERE ethnicity IS NULL) AS missing, (count(*) FILTER (WHERE ethnicity IS NULL))::DOUBLE / count(*) AS missing_share, NULL::DOUBLE AS median, count(DISTINCT ethnicity) AS distinct_values FROM raw
UNION ALL SELECT 'admission_type' AS column_name, 'text' AS kind, count(*) FILTER (WHERE admission_type IS NULL) AS missing, (count(*) FILTER (WHERE admission_type IS NULL))::DOUBLE / count(*) AS missing_share, NULL::DOUBLE AS median, count(DISTINCT admission_type) AS distinct_values FROM raw
UNION ALL SELECT 'heart_rate' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE heart_rate IS NULL) AS missing, (count(*) FILTER (WHERE heart_rate IS NULL))::DOUBLE / count(*) AS missing_share, median(heart_rate::DOUBLE) AS median, count(DISTINCT round(heart_rate::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'temperature' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE temperature IS NULL) AS missing, (count(*) FILTER (WHERE temperature IS NULL))::DOUBLE / count(*) AS missing_share, median(temperature::DOUBLE) AS median, count(DISTINCT round(temperature::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'respiratory_rate' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE respiratory_rate IS NULL) AS missing, (count(*) FILTER (WHERE respiratory_rate IS NULL))::DOUBLE / count(*) AS missing_share, median(respiratory_rate::DOUBLE) AS median, count(DISTINCT round(respiratory_rate::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'systolic_bp' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE systolic_bp IS NULL) AS missing, (count(*) FILTER (WHERE systolic_bp IS NULL))::DOUBLE / count(*) AS missing_share, median(systolic_bp::DOUBLE) AS median, count(DISTINCT round(systolic_bp::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'spo2' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE spo2 IS NULL) AS missing, (count(*) FILTER (WHERE spo2 IS NULL))::DOUBLE / count(*) AS missing_share, median(spo2::DOUBLE) AS median, count(DISTINCT round(spo2::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'wbc' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE wbc IS NULL) AS missing, (count(*) FILTER (WHERE wbc IS NULL))::DOUBLE / count(*) AS missing_share, median(wbc::DOUBLE) AS median, count(DISTINCT round(wbc::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'lactate' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE lactate IS NULL) AS missing, (count(*) FILTER (WHERE lactate IS NULL))::DOUBLE / count(*) AS missing_share, median(lactate::DOUBLE) AS median, count(DISTINCT round(lactate::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'creatinine' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE creatinine IS NULL) AS missing, (count(*) FILTER (WHERE creatinine IS NULL))::DOUBLE / count(*) AS missing_share, median(creatinine::DOUBLE) AS median, count(DISTINCT round(creatinine::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'sepsis_label' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE sepsis_label IS NULL) AS missing, (count(*) FILTER (WHERE sepsis_label IS NULL))::DOUBLE / count(*) AS missing_share, median(sepsis_label::DOUBLE) AS median, count(DISTINCT round(sepsis_label::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'qsofa_score' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE qsofa_score IS NULL) AS missing, (count(*) FILTER (WHERE qsofa_score IS NULL))::DOUBLE / count(*) AS missing_share, median(qsofa_score::DOUBLE) AS median, count(DISTINCT round(qsofa_score::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'sirs_score' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE sirs_score IS NULL) AS missing, (count(*) FILTER (WHERE sirs_score IS NULL))::DOUBLE / count(*) AS missing_share, median(sirs_score::DOUBLE) AS median, count(DISTINCT round(sirs_score::DOUBLE, 9)) AS distinct_values FROM raw
UNION ALL SELECT 'meets_sirs' AS column_name, 'numeric' AS kind, count(*) FILTER (WHERE meets_sirs IS NULL) AS missing, (count(*) FILTER (WHERE meets_sirs IS NULL))::DOUBLE / count(*) AS missing_share, median(meets_sirs::DOUBLE) AS median, count(DISTINCT round(meets_sirs::DOUBLE, 9)) AS distinct_values FROM raw
