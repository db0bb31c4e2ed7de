-- Headline dashboard numbers over all predictions.
WITH p AS (SELECT DISTINCT * FROM predictions)
SELECT count(*) AS total,
  count(*) FILTER (WHERE risk_probability >= 0.7) AS high,
  count(*) FILTER (WHERE risk_probability >= 0.3 AND risk_probability < 0.7) AS medium,
  count(*) FILTER (WHERE risk_probability < 0.3) AS low,
  count(DISTINCT patient_id) AS patients,
  avg(CASE WHEN is_correct THEN 1.0 WHEN NOT is_correct THEN 0.0 END) AS accuracy
FROM p
