-- Ten-bin calibration of logged probabilities against outcomes.
WITH p AS (SELECT DISTINCT * FROM predictions),
lab AS (
  SELECT id, model_version, CASE WHEN is_correct THEN prediction_result ELSE NOT prediction_result END AS label,
    risk_probability AS score, prediction_result AS predicted
  FROM p WHERE prediction_result IS NOT NULL AND is_correct IS NOT NULL
)
SELECT model_version, CAST(least(floor(score * 10), 9) AS INTEGER) AS bin, avg(score::DOUBLE) AS mean_score,
  avg(CASE WHEN label THEN 1.0 ELSE 0.0 END) AS positive_rate, count(*) AS count
FROM lab GROUP BY model_version, CAST(least(floor(score * 10), 9) AS INTEGER)
