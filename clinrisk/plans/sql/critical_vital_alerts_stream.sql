-- One pending alert per chart row_id whose vital reading is outside its critical bounds.
WITH cv AS (
  SELECT DISTINCT r.row_id, r.subject_id, r.measure, r.valuenum AS value, r.charttime
  FROM (SELECT *, CASE WHEN itemid IN (211, 220045) THEN 'heart_rate' WHEN itemid IN (676) THEN 'temperature' WHEN itemid IN (615, 618) THEN 'respiratory_rate' WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'systolic_bp' WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN 'diastolic_bp' WHEN itemid IN (646, 220277) THEN 'spo2' END AS measure FROM chartevents
        WHERE itemid IN (51, 211, 442, 455, 615, 618, 646, 676, 6701, 8368, 8440, 8441, 8555, 220045, 220050, 220051, 220179, 220180, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)) r
  JOIN (VALUES ('heart_rate', 40, 140), ('temperature', 35, 40), ('respiratory_rate', 8, 30), ('systolic_bp', 70, 200), ('diastolic_bp', 40, 120), ('spo2', 90, 100)) AS b(measure, lo, hi) ON b.measure = r.measure
  WHERE r.valuenum < b.lo OR r.valuenum > b.hi
)
SELECT row_id, subject_id, measure, value, charttime, 'CRITICAL_VITAL' AS alert_type, 'High' AS severity,
  'pending' AS status FROM cv
