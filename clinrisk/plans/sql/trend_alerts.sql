-- Predictions whose probability rose strictly across three successive predictions of the patient.
WITH p AS (SELECT DISTINCT patient_id, id, prediction_timestamp, risk_probability FROM predictions),
l AS (
  SELECT *, lag(risk_probability, 1) OVER w AS p1, lag(risk_probability, 2) OVER w AS p2
  FROM p WINDOW w AS (PARTITION BY patient_id ORDER BY prediction_timestamp, id)
)
SELECT patient_id, id, prediction_timestamp, risk_probability, p1 AS previous_probability, p2 AS first_probability,
  'TREND_WORSENING' AS alert_type
FROM l WHERE risk_probability > p1 AND p1 > p2
