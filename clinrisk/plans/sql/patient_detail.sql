-- Per patient: profile, latest value of each vital and lab, and the three latest predictions.
WITH p AS (SELECT DISTINCT * FROM predictions),
cv AS (SELECT * FROM chartevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)),
lv AS (SELECT * FROM labevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum)),
v AS (SELECT subject_id, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (211, 220045)) AS heart_rate, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (676, 677)) AS temperature, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (615, 618)) AS respiratory_rate, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (51, 442, 455, 6701, 220179, 220050)) AS systolic_bp, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (646, 220277)) AS spo2
      FROM cv GROUP BY subject_id),
l AS (SELECT subject_id, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (51221, 51133)) AS wbc, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (50813, 50931)) AS lactate, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (50971, 50868)) AS creatinine, arg_max(valuenum, (charttime, row_id)) FILTER (WHERE itemid IN (51265, 51237)) AS platelets
      FROM lv GROUP BY subject_id),
r AS (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY prediction_timestamp DESC, id DESC) AS rn FROM p),
lp AS (SELECT patient_id, list({'id': id, 'prediction_timestamp': prediction_timestamp, 'risk_probability': risk_probability,
         'model_version': model_version} ORDER BY prediction_timestamp DESC, id DESC) AS last_predictions
       FROM r WHERE rn <= 3 GROUP BY patient_id)
SELECT pt.subject_id, pt.gender, pt.dob,
  v.heart_rate AS latest_heart_rate, v.temperature AS latest_temperature, v.respiratory_rate AS latest_respiratory_rate, v.systolic_bp AS latest_systolic_bp, v.spo2 AS latest_spo2,
  l.wbc AS latest_wbc, l.lactate AS latest_lactate, l.creatinine AS latest_creatinine, l.platelets AS latest_platelets,
  coalesce(lp.last_predictions, []) AS last_predictions
FROM patients pt LEFT JOIN v ON v.subject_id = pt.subject_id LEFT JOIN l ON l.subject_id = pt.subject_id
LEFT JOIN lp ON lp.patient_id = pt.subject_id
