-- Patient means with missing values replaced by each column's median.
WITH vit AS (
  SELECT subject_id, avg(CASE WHEN itemid IN (211, 220045) THEN valuenum END) AS heart_rate,
    avg(CASE WHEN itemid IN (676, 677) THEN valuenum END) AS temperature,
    avg(CASE WHEN itemid IN (615, 618) THEN valuenum END) AS respiratory_rate,
    avg(CASE WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN valuenum END) AS systolic_bp,
    avg(CASE WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN valuenum END) AS diastolic_bp,
    avg(CASE WHEN itemid IN (646, 220277) THEN valuenum END) AS spo2
  FROM (SELECT DISTINCT row_id, subject_id, itemid, valuenum FROM chartevents
        WHERE itemid IN (51, 211, 442, 455, 615, 618, 646, 676, 677, 6701, 8368, 8440, 8441, 8555, 220045, 220050, 220051, 220179, 220180, 220277) AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1))
  GROUP BY subject_id
),
lab AS (
  SELECT subject_id, avg(CASE WHEN itemid IN (51221, 51133) THEN valuenum END) AS wbc,
    avg(CASE WHEN itemid IN (50813, 50931) THEN valuenum END) AS lactate,
    avg(CASE WHEN itemid IN (50971, 50868) THEN valuenum END) AS creatinine,
    avg(CASE WHEN itemid IN (51265, 51237) THEN valuenum END) AS platelets
  FROM labevents WHERE itemid IN (50813, 50868, 50931, 50971, 51133, 51221, 51237, 51265) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  GROUP BY subject_id
),
pm AS (
  SELECT p.subject_id, v.heart_rate, v.temperature, v.respiratory_rate, v.systolic_bp, v.diastolic_bp, v.spo2,
    l.wbc, l.lactate, l.creatinine, l.platelets
  FROM patients p LEFT JOIN vit v ON v.subject_id = p.subject_id LEFT JOIN lab l ON l.subject_id = p.subject_id
),
med AS (SELECT median(heart_rate) AS m_heart_rate, median(temperature) AS m_temperature, median(respiratory_rate) AS m_respiratory_rate, median(systolic_bp) AS m_systolic_bp, median(diastolic_bp) AS m_diastolic_bp, median(spo2) AS m_spo2, median(wbc) AS m_wbc, median(lactate) AS m_lactate, median(creatinine) AS m_creatinine, median(platelets) AS m_platelets FROM pm),
imp AS (SELECT subject_id, coalesce(heart_rate, m_heart_rate) AS heart_rate, coalesce(temperature, m_temperature) AS temperature, coalesce(respiratory_rate, m_respiratory_rate) AS respiratory_rate, coalesce(systolic_bp, m_systolic_bp) AS systolic_bp, coalesce(diastolic_bp, m_diastolic_bp) AS diastolic_bp, coalesce(spo2, m_spo2) AS spo2, coalesce(wbc, m_wbc) AS wbc, coalesce(lactate, m_lactate) AS lactate, coalesce(creatinine, m_creatinine) AS creatinine, coalesce(platelets, m_platelets) AS platelets FROM pm, med)
SELECT * FROM imp
