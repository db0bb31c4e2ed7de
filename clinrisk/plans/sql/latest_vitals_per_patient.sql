-- Newest valid chart reading per patient and item.
SELECT subject_id, itemid, arg_max(row_id, (charttime, row_id)) AS row_id, max(charttime) AS charttime,
  arg_max(valuenum, (charttime, row_id)) AS valuenum
FROM chartevents
WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)
GROUP BY subject_id, itemid
