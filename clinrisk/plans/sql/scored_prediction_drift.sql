-- Share, mean score and observed outcome rate of each risk level per model version and day.
WITH p AS (
  SELECT model_version, CAST(prediction_timestamp AS DATE) AS day, CAST(risk_probability AS DOUBLE) AS score,
    CASE WHEN risk_probability < 0.3 THEN 'Low Risk' WHEN risk_probability < 0.7 THEN 'Medium Risk' ELSE 'High Risk' END AS level,
    CASE WHEN is_correct THEN prediction_result WHEN NOT is_correct THEN NOT prediction_result END AS outcome
  FROM (SELECT DISTINCT * FROM predictions)
),
days AS (SELECT model_version, day, count(*) AS n FROM p GROUP BY ALL),
levels AS (SELECT unnest(['Low Risk', 'Medium Risk', 'High Risk']) AS level)
SELECT d.model_version, d.day, l.level, count(p.score) AS predictions, count(p.score) / d.n AS share,
  avg(p.score) AS mean_probability, count(p.outcome) AS labelled, avg(CAST(p.outcome AS INTEGER)) AS observed_rate
FROM days d CROSS JOIN levels l
LEFT JOIN p ON p.model_version = d.model_version AND p.day = d.day AND p.level = l.level
GROUP BY d.model_version, d.day, l.level, d.n
