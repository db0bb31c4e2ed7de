-- Critical vitals, high-risk predictions and abnormal labs as pending alerts.
WITH cv AS (
  SELECT DISTINCT r.row_id, r.subject_id, r.measure, r.valuenum AS value, r.charttime
  FROM (SELECT *, CASE WHEN itemid IN (211, 220045) THEN 'heart_rate' WHEN itemid IN (676) THEN 'temperature' WHEN itemid IN (615, 618) THEN 'respiratory_rate' WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'systolic_bp' WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN 'diastolic_bp' WHEN itemid IN (646, 220277) THEN 'spo2' END AS measure FROM chartevents
        WHERE itemid IN (51, 211, 442, 455, 615, 618, 646, 676, 6701, 8368, 8440, 8441, 8555, 220045, 220050, 220051, 220179, 220180, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)) r
  JOIN (VALUES ('heart_rate', 40, 140), ('temperature', 35, 40), ('respiratory_rate', 8, 30), ('systolic_bp', 70, 200), ('diastolic_bp', 40, 120), ('spo2', 90, 100)) AS b(measure, lo, hi) ON b.measure = r.measure
  WHERE r.valuenum < b.lo OR r.valuenum > b.hi
),
lab AS (
  SELECT l.row_id, l.subject_id, l.valuenum, l.charttime
  FROM (SELECT *, CASE WHEN itemid IN (51221, 51133) THEN 'wbc' WHEN itemid IN (50813, 50931) THEN 'lactate' WHEN itemid IN (50971, 50868) THEN 'creatinine' WHEN itemid IN (51265, 51237) THEN 'platelets' END AS measure FROM labevents
        WHERE itemid IN (50813, 50868, 50931, 50971, 51133, 51221, 51237, 51265) AND valuenum IS NOT NULL AND NOT isnan(valuenum)) l
  JOIN (VALUES ('wbc', 4, 11), ('lactate', 0.5, 2), ('creatinine', 0.6, 1.2), ('platelets', 150, 450)) AS b(measure, lo, hi) ON b.measure = l.measure
  WHERE l.valuenum < b.lo OR l.valuenum > b.hi
)
SELECT 'CRITICAL_VITAL' AS alert_type, row_id AS source_id, subject_id AS patient_id, 'High' AS severity, value,
  charttime AS event_time, 'pending' AS status FROM cv
UNION ALL
SELECT DISTINCT 'HIGH_RISK_PREDICTION', id, patient_id, 'High', risk_probability::DOUBLE, prediction_timestamp, 'pending'
FROM predictions WHERE risk_probability >= 0.7
UNION ALL
SELECT 'LAB_ABNORMALITY', row_id, subject_id, 'Medium', valuenum, charttime, 'pending' FROM lab
