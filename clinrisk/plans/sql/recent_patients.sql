-- The ten most recently scored patients with age and latest risk level.
WITH p AS (SELECT DISTINCT * FROM predictions),
lp AS (
  SELECT patient_id, arg_max(risk_probability, (prediction_timestamp, id)) AS risk_probability,
    max(prediction_timestamp) AS prediction_timestamp, arg_max(id, (prediction_timestamp, id)) AS pid
  FROM p GROUP BY patient_id
),
top AS (SELECT * FROM lp ORDER BY prediction_timestamp DESC, pid DESC LIMIT 10)
SELECT t.patient_id, CAST(CASE WHEN t.prediction_timestamp >= pt.dob THEN (year(t.prediction_timestamp) - year(pt.dob)) - (CASE WHEN strftime(t.prediction_timestamp, '%m%d%H%M%S%f') < strftime(pt.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(pt.dob) - year(t.prediction_timestamp)) - (CASE WHEN strftime(pt.dob, '%m%d%H%M%S%f') < strftime(t.prediction_timestamp, '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age, t.risk_probability,
  CASE WHEN t.risk_probability < 0.3 THEN 'Low Risk' WHEN t.risk_probability < 0.7 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level,
  t.prediction_timestamp
FROM top t LEFT JOIN patients pt ON pt.subject_id = t.patient_id
