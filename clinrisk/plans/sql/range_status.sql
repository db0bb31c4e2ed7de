-- Each valid vital and lab reading placed against normal and critical bounds.
WITH r AS (
  SELECT DISTINCT 'chart' AS source, row_id, subject_id, CASE WHEN itemid IN (211, 220045) THEN 'heart_rate' WHEN itemid IN (676) THEN 'temperature' WHEN itemid IN (615, 618) THEN 'respiratory_rate' WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN 'systolic_bp' WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN 'diastolic_bp' WHEN itemid IN (646, 220277) THEN 'spo2' END AS measure, valuenum AS value FROM chartevents
  WHERE itemid IN (51, 211, 442, 455, 615, 618, 646, 676, 6701, 8368, 8440, 8441, 8555, 220045, 220050, 220051, 220179, 220180, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)
  UNION ALL
  SELECT 'lab', row_id, subject_id, CASE WHEN itemid IN (51221, 51133) THEN 'wbc' WHEN itemid IN (50813, 50931) THEN 'lactate' WHEN itemid IN (50971, 50868) THEN 'creatinine' WHEN itemid IN (51265, 51237) THEN 'platelets' END, valuenum FROM labevents
  WHERE itemid IN (50813, 50868, 50931, 50971, 51133, 51221, 51237, 51265) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
),
b AS (SELECT * FROM (VALUES ('heart_rate', 60, 100, 40, 140), ('temperature', 36, 38, 35, 40), ('respiratory_rate', 12, 20, 8, 30), ('systolic_bp', 90, 140, 70, 200), ('diastolic_bp', 60, 90, 40, 120), ('spo2', 94, 100, 90, 100), ('wbc', 4, 11, 2, 30), ('lactate', 0.5, 2, 0.5, 10), ('creatinine', 0.6, 1.2, 0.5, 8), ('platelets', 150, 450, 50, 1000))
      AS t(measure, nlo, nhi, clo, chi))
SELECT r.source, r.row_id, r.subject_id, r.measure, r.value,
  CASE WHEN r.value < b.clo OR r.value > b.chi THEN 'critical' WHEN r.value < b.nlo OR r.value > b.nhi THEN 'abnormal' ELSE 'normal' END AS status
FROM r JOIN b ON b.measure = r.measure
