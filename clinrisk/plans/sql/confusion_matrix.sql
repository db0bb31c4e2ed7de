-- Actual by predicted counts per model version, zero cells included.
WITH p AS (SELECT DISTINCT * FROM predictions),
lab AS (
  SELECT id, model_version, CASE WHEN is_correct THEN prediction_result ELSE NOT prediction_result END AS label,
    risk_probability AS score, prediction_result AS predicted
  FROM p WHERE prediction_result IS NOT NULL AND is_correct IS NOT NULL
),
cm AS (
  SELECT model_version, count(*) AS n,
    count(*) FILTER (WHERE NOT label AND NOT predicted) AS tn, count(*) FILTER (WHERE NOT label AND predicted) AS fp,
    count(*) FILTER (WHERE label AND NOT predicted) AS fn, count(*) FILTER (WHERE label AND predicted) AS tp
  FROM lab GROUP BY model_version
)
SELECT model_version, 0 AS actual, 0 AS predicted, tn AS count FROM cm
UNION ALL SELECT model_version, 0, 1, fp FROM cm
UNION ALL SELECT model_version, 1, 0, fn FROM cm
UNION ALL SELECT model_version, 1, 1, tp FROM cm
