-- Per patient, mean of six vitals over fixed item-id sets (valid, non-error, one per row_id).
WITH vit AS (
  SELECT subject_id,
    avg(CASE WHEN itemid IN (211, 220045) THEN valuenum END) AS heart_rate,
    avg(CASE WHEN itemid IN (676, 677) THEN valuenum END) AS temperature,
    avg(CASE WHEN itemid IN (615, 618) THEN valuenum END) AS respiratory_rate,
    avg(CASE WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN valuenum END) AS systolic_bp,
    avg(CASE WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN valuenum END) AS diastolic_bp,
    avg(CASE WHEN itemid IN (646, 220277) THEN valuenum END) AS spo2
  FROM (SELECT DISTINCT row_id, subject_id, itemid, valuenum FROM chartevents
        WHERE itemid IN (51, 211, 442, 455, 615, 618, 646, 676, 677, 6701, 8368, 8440, 8441, 8555, 220045, 220050, 220051, 220179, 220180, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1))
  GROUP BY subject_id
)
SELECT subject_id, heart_rate, temperature, respiratory_rate, systolic_bp, diastolic_bp, spo2 FROM vit
