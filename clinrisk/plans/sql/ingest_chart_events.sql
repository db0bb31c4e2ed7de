-- Valid chart rows once per row_id, NaN values as NULL, with their chart date.
SELECT DISTINCT row_id, subject_id, hadm_id, icustay_id, itemid, charttime, storetime, value,
  CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS valuenum, valueuom, warning, error,
  CAST(charttime AS DATE) AS chart_date
FROM chartevents
WHERE subject_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL
  AND itemid IN (SELECT itemid FROM d_items)
