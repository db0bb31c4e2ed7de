-- ROC points per distinct score plus the origin, and the trapezoid area, per model version.
WITH p AS (SELECT DISTINCT * FROM predictions),
lab AS (
  SELECT id, model_version, CASE WHEN is_correct THEN prediction_result ELSE NOT prediction_result END AS label,
    risk_probability AS score, prediction_result AS predicted
  FROM p WHERE prediction_result IS NOT NULL AND is_correct IS NOT NULL
),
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
ra AS (
  SELECT model_version,
    CASE WHEN count(*) FILTER (WHERE fpr IS NULL OR tpr IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(CASE WHEN i > 1 THEN (fpr - px) * (tpr + py) / 2 END), 0.0) END AS area
  FROM (SELECT *, lag(fpr) OVER w AS px, lag(tpr) OVER w AS py, row_number() OVER w AS i FROM roc
        WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST))
  GROUP BY model_version
)
SELECT r.model_version, threshold, fpr, tpr, ra.area FROM roc r JOIN ra ON ra.model_version = r.model_version
