-- The ten newest predictions with patient, model and correctness.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT id, patient_id, prediction_timestamp, risk_probability, model_version, is_correct
FROM p ORDER BY prediction_timestamp DESC, id DESC LIMIT 10
