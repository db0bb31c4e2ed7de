-- Chart rows with a value present and not marked as an error, one per row_id.
SELECT DISTINCT row_id, subject_id, hadm_id, itemid, charttime, valuenum
FROM chartevents WHERE valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)
