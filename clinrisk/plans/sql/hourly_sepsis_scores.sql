-- Latest vitals and white cells at the end of every hour of an admission, with qSOFA and SIRS.
WITH r AS (
  SELECT hadm_id, itemid, charttime, row_id, valuenum FROM chartevents
  WHERE hadm_id IS NOT NULL AND valuenum > 0 AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1) AND itemid IN (211, 220045, 676, 615, 618, 51, 442, 455, 6701, 220179, 220050, 930004)
  UNION ALL
  SELECT hadm_id, itemid, charttime, row_id, valuenum FROM labevents
  WHERE hadm_id IS NOT NULL AND valuenum > 0 AND NOT isnan(valuenum) AND itemid IN (51221, 51133)
),
h AS (
  SELECT hadm_id, unnest(generate_series(min(date_trunc('hour', charttime)), max(date_trunc('hour', charttime)), INTERVAL 1 HOUR)) AS hour
  FROM r GROUP BY hadm_id
),
m AS (
  SELECT h.hadm_id, h.hour,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (211, 220045)) AS heart_rate,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (676)) AS temperature,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (615, 618)) AS respiratory_rate,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (51, 442, 455, 6701, 220179, 220050)) AS systolic_bp,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (930004)) AS gcs,
    arg_max(r.valuenum, (r.charttime, r.row_id)) FILTER (r.itemid IN (51221, 51133)) AS wbc
  FROM h JOIN r ON r.hadm_id = h.hadm_id AND r.charttime < h.hour + INTERVAL 1 HOUR GROUP BY h.hadm_id, h.hour
),
s AS (
  SELECT *, CAST(coalesce(respiratory_rate >= 22, false) AS INTEGER) + CAST(coalesce(systolic_bp <= 100, false) AS INTEGER)
      + CAST(coalesce(gcs <= 13, false) AS INTEGER) AS qsofa_score,
    CAST(coalesce(temperature >= 38 OR temperature <= 36, false) AS INTEGER) + CAST(coalesce(heart_rate >= 90, false) AS INTEGER)
      + CAST(coalesce(respiratory_rate >= 20, false) AS INTEGER) + CAST(coalesce(wbc >= 12 OR wbc <= 4, false) AS INTEGER) AS sirs_score
  FROM m
)
SELECT *, CAST(sirs_score >= 2 AS INTEGER) AS meets_sirs FROM s
