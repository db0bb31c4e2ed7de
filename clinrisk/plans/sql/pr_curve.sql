-- Precision-recall points per distinct score plus the anchor, and the trapezoid area.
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
pr AS (
  SELECT DISTINCT model_version, NULL::DOUBLE AS threshold, 1.0 AS precision, 0.0 AS recall FROM pts
  UNION ALL
  SELECT model_version, score::DOUBLE, tp::DOUBLE / nullif(tp + fp, 0), tp::DOUBLE / nullif(P, 0) FROM pts
),
pa AS (
  SELECT model_version,
    CASE WHEN count(*) FILTER (WHERE recall IS NULL OR precision IS NULL) > 0 THEN NULL
         ELSE coalesce(sum(CASE WHEN i > 1 THEN (recall - px) * (precision + py) / 2 END), 0.0) END AS area
  FROM (SELECT *, lag(recall) OVER w AS px, lag(precision) OVER w AS py, row_number() OVER w AS i FROM pr
        WINDOW w AS (PARTITION BY model_version ORDER BY threshold DESC NULLS FIRST))
  GROUP BY model_version
)
SELECT r.model_version, threshold, precision, recall, pa.area FROM pr r JOIN pa ON pa.model_version = r.model_version
