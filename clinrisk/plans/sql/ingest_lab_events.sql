-- Valid lab rows per row_id, NaN values as NULL, with a numeric flag and chart date.
SELECT row_id, subject_id, hadm_id, itemid, charttime, value,
  CASE WHEN isnan(valuenum) THEN NULL ELSE valuenum END AS valuenum, valueuom, flag,
  (valuenum IS NOT NULL AND NOT isnan(valuenum)) AS is_numeric, CAST(charttime AS DATE) AS chart_date
FROM labevents
WHERE subject_id IS NOT NULL AND itemid IS NOT NULL AND charttime IS NOT NULL
  AND itemid IN (SELECT itemid FROM d_labitems)
