-- Positive lab results whose item is in the lab dictionary.
SELECT l.row_id, l.subject_id, l.hadm_id, l.itemid, d.label, l.charttime, l.valuenum, l.valueuom, l.flag
FROM labevents l JOIN d_labitems d ON d.itemid = l.itemid
WHERE l.valuenum IS NOT NULL AND NOT isnan(l.valuenum) AND l.valuenum > 0
