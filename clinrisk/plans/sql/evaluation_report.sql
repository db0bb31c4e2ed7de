-- Full evaluation of logged predictions per model version.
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
k2 AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM k),
sc AS (SELECT model_version, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
        FROM lab GROUP BY model_version, score),
pts AS (
  SELECT model_version, score,
    sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
    sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
    sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N
  FROM sc
),
roc AS (
  SELECT DISTINCT model_version, NULL::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM pts
  UNION ALL
  SELECT model_version, score::DOUBLE, fp::DOUBLE / nullif(N, 0), tp::DOUBLE / nullif(P, 0) FROM pts
),
pr AS (
  SELECT DISTINCT model_version, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall FROM pts
  UNION ALL
  SELECT model_version, score::DOUBLE, tp::DOUBLE / nullif(tp + fp, 0), tp::DOUBLE / nullif(P, 0) FROM pts
),
ra AS (
  SELECT model_version,
    CASE WHEN count(*) FILTER (WHERE fpr IS NULL OR tpr IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(CASE WHEN i > 1 THEN (fpr - px) * (tpr + py) / 2 END), 0.0) END AS area
  FROM (SELECT *, lag(fpr) OVER w AS px, lag(tpr) OVER w AS py, row_number() OVER w AS i FROM roc
        WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST))
  GROUP BY model_version
),
pa AS (
  SELECT model_version,
    CASE WHEN count(*) FILTER (WHERE recall IS NULL OR precision IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(CASE WHEN i > 1 THEN (recall - px) * (precision + py) / 2 END), 0.0) END AS area
  FROM (SELECT *, lag(recall) OVER w AS px, lag(precision) OVER w AS py, row_number() OVER w AS i FROM pr
        WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST))
  GROUP BY model_version
)
SELECT c.model_version, c.n, c.tp + c.fn AS positives, coalesce((c.tp + c.fn)::DOUBLE / nullif((c.n), 0), 0.0) AS positive_rate,
  coalesce((c.tp + c.tn)::DOUBLE / nullif((c.n), 0), 0.0) AS accuracy,
  coalesce((p0 * s0 + p1 * s1)::DOUBLE / nullif((k2.n), 0), 0.0) AS weighted_precision, coalesce((r0 * s0 + r1 * s1)::DOUBLE / nullif((k2.n), 0), 0.0) AS weighted_recall,
  coalesce((f0 * s0 + f1 * s1)::DOUBLE / nullif((k2.n), 0), 0.0) AS weighted_f1, ra.area AS roc_auc, pa.area AS pr_auc, c.tn, c.fp, c.fn, c.tp
FROM cm c JOIN k2 ON k2.model_version = c.model_version
LEFT JOIN ra ON ra.model_version = c.model_version LEFT JOIN pa ON pa.model_version = c.model_version
