-- Per patient: latest risk, number of predictions and time of the last charted vital.
WITH p AS (SELECT DISTINCT * FROM predictions),
lp AS (
  SELECT patient_id, arg_max(risk_probability, (prediction_timestamp, id)) AS prob,
    max(prediction_timestamp) AS ts, arg_max(id, (prediction_timestamp, id)) AS pid, count(*) AS cnt
  FROM p GROUP BY patient_id
),
lc AS (SELECT subject_id, max(charttime) AS last_vitals_at FROM chartevents GROUP BY subject_id)
SELECT pt.subject_id, pt.gender, lp.prob AS latest_probability,
  CASE WHEN lp.prob < 0.3 THEN 'Low Risk' WHEN lp.prob < 0.7 THEN 'Medium Risk' WHEN lp.prob IS NOT NULL THEN 'High Risk' END AS latest_level,
  lp.ts AS latest_prediction_at, coalesce(lp.cnt, 0) AS prediction_count, lc.last_vitals_at
FROM patients pt LEFT JOIN lp ON lp.patient_id = pt.subject_id LEFT JOIN lc ON lc.subject_id = pt.subject_id
