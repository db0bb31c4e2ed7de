-- Per admission, mean of positive vital readings of items whose label names the measure.
WITH vagg AS (
  SELECT v.hadm_id,
    avg(CASE WHEN m.l LIKE '%heart rate%' THEN v.valuenum END) AS heart_rate,
    avg(CASE WHEN m.l LIKE '%temperature%' THEN v.valuenum END) AS temperature,
    avg(CASE WHEN m.l LIKE '%respiratory rate%' THEN v.valuenum END) AS respiratory_rate,
    avg(CASE WHEN m.l LIKE '%blood pressure%' AND m.l LIKE '%systolic%' THEN v.valuenum END) AS systolic_bp,
    avg(CASE WHEN m.l LIKE '%oxygen saturation%' THEN v.valuenum END) AS spo2
  FROM (SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM chartevents
        WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND valuenum > 0) v
  JOIN (SELECT itemid, lower(label) AS l FROM d_items
        WHERE lower(label) LIKE '%heart rate%' OR lower(label) LIKE '%temperature%'
           OR lower(label) LIKE '%respiratory rate%' OR (lower(label) LIKE '%blood pressure%' AND lower(label) LIKE '%systolic%')
           OR lower(label) LIKE '%oxygen saturation%') m ON m.itemid = v.itemid
  GROUP BY v.hadm_id
)
SELECT hadm_id, heart_rate, temperature, respiratory_rate, systolic_bp, spo2 FROM vagg
