-- Per-class precision, recall, F1, support with macro and weighted averages.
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
),
k AS (
  SELECT model_version, n, coalesce((tn)::DOUBLE / nullif((tn + fn), 0), 0.0) AS p0, coalesce((tn)::DOUBLE / nullif((tn + fp), 0), 0.0) AS r0, tn + fp AS s0,
    coalesce((tp)::DOUBLE / nullif((tp + fp), 0), 0.0) AS p1, coalesce((tp)::DOUBLE / nullif((tp + fn), 0), 0.0) AS r1, tp + fn AS s1 FROM cm
),
k2 AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM k)
SELECT model_version, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM k2
UNION ALL SELECT model_version, '1', p1, r1, f1, s1 FROM k2
UNION ALL SELECT model_version, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n FROM k2
UNION ALL SELECT model_version, 'weighted avg', coalesce((p0 * s0 + p1 * s1)::DOUBLE / nullif((n), 0), 0.0), coalesce((r0 * s0 + r1 * s1)::DOUBLE / nullif((n), 0), 0.0),
  coalesce((f0 * s0 + f1 * s1)::DOUBLE / nullif((n), 0), 0.0), n FROM k2
