-- Per admission, mean of positive lab values of items whose label names WBC, lactate or creatinine.
WITH lagg AS (
  SELECT v.hadm_id,
    avg(CASE WHEN m.l LIKE '%white blood cell%' THEN v.valuenum END) AS wbc,
    avg(CASE WHEN m.l LIKE '%lactate%' THEN v.valuenum END) AS lactate,
    avg(CASE WHEN m.l LIKE '%creatinine%' THEN v.valuenum END) AS creatinine
  FROM (SELECT hadm_id, itemid, valuenum FROM labevents
        WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND valuenum > 0) v
  JOIN (SELECT itemid, lower(label) AS l FROM d_labitems
        WHERE lower(label) LIKE '%white blood cell%' OR lower(label) LIKE '%lactate%' OR lower(label) LIKE '%creatinine%') m
    ON m.itemid = v.itemid
  GROUP BY v.hadm_id
)
SELECT hadm_id, wbc, lactate, creatinine FROM lagg
