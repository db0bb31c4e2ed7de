-- Accuracy, precision, recall, F1, specificity and ROC area per model version.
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
sc AS (SELECT model_version, score, count(*) FILTER (WHERE label) AS pos, count(*) FILTER (WHERE NOT label) AS neg
        FROM lab GROUP BY model_version, score),
auc AS (
  SELECT model_version, sum(pos * (coalesce(nb, 0) + neg * 0.5)) / nullif((sum(pos) * sum(neg))::DOUBLE, 0) AS roc_auc
  FROM (SELECT *, sum(neg) OVER (PARTITION BY model_version ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS nb FROM sc)
  GROUP BY model_version
),
m AS (SELECT model_version, n, coalesce((tp + tn)::DOUBLE / nullif((n), 0), 0.0) AS accuracy, coalesce((tp)::DOUBLE / nullif((tp + fp), 0), 0.0) AS precision, coalesce((tp)::DOUBLE / nullif((tp + fn), 0), 0.0) AS recall,
        coalesce((tn)::DOUBLE / nullif((tn + fp), 0), 0.0) AS specificity FROM cm)
SELECT m.model_version, n, accuracy, precision, recall,
  coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1, specificity, a.roc_auc
FROM m LEFT JOIN auc a ON a.model_version = m.model_version
