-- Both risk-band schemes, confidence bands and agreement with the stored level.
WITH p AS (SELECT DISTINCT * FROM predictions),
b AS (
  SELECT id, risk_level,
    CASE WHEN risk_probability < 0.3 THEN 'Low Risk' WHEN risk_probability < 0.7 THEN 'Medium Risk' ELSE 'High Risk' END AS level,
    CASE WHEN risk_probability >= 0.7 THEN 'High' WHEN risk_probability >= 0.4 THEN 'Medium' ELSE 'Low' END AS triage,
    CASE WHEN risk_probability > 0.8 OR risk_probability < 0.2 THEN 'High'
         WHEN risk_probability > 0.6 OR risk_probability < 0.4 THEN 'Medium' ELSE 'Low' END AS confidence
  FROM p
)
SELECT id, level, triage, confidence,
  CASE WHEN risk_level IS NULL THEN NULL
       ELSE lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g')) = lower(level) OR lower(regexp_replace(risk_level, '^\s+|\s+$', '', 'g')) = lower(triage) END AS stored_agrees
FROM b
