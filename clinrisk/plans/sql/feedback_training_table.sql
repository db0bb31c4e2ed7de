-- Judged predictions with the true outcome and the latest measures known when they were made.
WITH r AS (
  SELECT subject_id, itemid, charttime, row_id, valuenum, greatest(charttime, coalesce(storetime, charttime)) AS known
  FROM chartevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)
    AND itemid IN (211, 220045, 676, 615, 618, 51, 442, 455, 6701, 220179, 220050, 8368, 8440, 8441, 8555, 220180, 220051, 646, 220277)
  UNION ALL
  SELECT subject_id, itemid, charttime, row_id, valuenum, charttime FROM labevents
  WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND itemid IN (51221, 51133, 50813, 50931, 50971, 50868, 51265, 51237)
),
j AS (SELECT DISTINCT * FROM predictions WHERE prediction_result IS NOT NULL AND is_correct IS NOT NULL)
SELECT j.id, j.patient_id, j.prediction_timestamp, CAST(j.prediction_result = j.is_correct AS INTEGER) AS label, pt.gender,
  CAST(CASE WHEN j.prediction_timestamp >= pt.dob THEN (year(j.prediction_timestamp) - year(pt.dob)) - (CASE WHEN strftime(j.prediction_timestamp, '%m%d%H%M%S%f') < strftime(pt.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(pt.dob) - year(j.prediction_timestamp)) - (CASE WHEN strftime(pt.dob, '%m%d%H%M%S%f') < strftime(j.prediction_timestamp, '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (211, 220045)) AS heart_rate,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (676)) AS temperature,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (615, 618)) AS respiratory_rate,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (51, 442, 455, 6701, 220179, 220050)) AS systolic_bp,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (8368, 8440, 8441, 8555, 220180, 220051)) AS diastolic_bp,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (646, 220277)) AS spo2,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (51221, 51133)) AS wbc,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (50813, 50931)) AS lactate,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (50971, 50868)) AS creatinine,
  arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (51265, 51237)) AS platelets
FROM j LEFT JOIN patients pt ON pt.subject_id = j.patient_id
LEFT JOIN r ON r.subject_id = j.patient_id AND r.known <= j.prediction_timestamp
GROUP BY j.id, j.patient_id, j.prediction_timestamp, j.prediction_result, j.is_correct, pt.gender, pt.dob
