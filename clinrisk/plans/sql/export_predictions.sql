-- All predictions as export rows (time to the minute).
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT id, patient_id, strftime(prediction_timestamp, '%Y-%m-%d %H:%M') AS time, risk_level,
  risk_probability AS probability, model_version AS model
FROM p
