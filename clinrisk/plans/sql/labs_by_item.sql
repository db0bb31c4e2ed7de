-- Per patient, mean of six labs over fixed item-id sets, no error filter.
WITH lab AS (
  SELECT subject_id,
    avg(CASE WHEN itemid IN (50889, 50912) THEN valuenum END) AS sodium,
    avg(CASE WHEN itemid IN (50902, 50822) THEN valuenum END) AS potassium,
    avg(CASE WHEN itemid IN (50971, 50868) THEN valuenum END) AS creatinine,
    avg(CASE WHEN itemid IN (51221, 51133) THEN valuenum END) AS wbc,
    avg(CASE WHEN itemid IN (50813, 50931) THEN valuenum END) AS lactate,
    avg(CASE WHEN itemid IN (51265, 51237) THEN valuenum END) AS platelets
  FROM labevents WHERE itemid IN (50813, 50822, 50868, 50889, 50902, 50912, 50931, 50971, 51133, 51221, 51237, 51265) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  GROUP BY subject_id
)
SELECT subject_id, sodium, potassium, creatinine, wbc, lactate, platelets FROM lab
