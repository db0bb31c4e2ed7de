-- Positive readings of respiratory, vital-sign and cardiovascular items, with label and unit.
SELECT DISTINCT c.row_id, c.subject_id, c.hadm_id, c.icustay_id, c.itemid, d.label, c.charttime, c.valuenum, c.valueuom
FROM chartevents c JOIN d_items d ON d.itemid = c.itemid
WHERE d.category IN ('Respiratory', 'Vital Signs', 'Cardiovascular')
  AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum) AND c.valuenum > 0
