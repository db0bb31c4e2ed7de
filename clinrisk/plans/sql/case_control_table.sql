-- Patient-level case-control table with per-patient vital and lab means by item id.
WITH sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd
  WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
),
cases AS (
  SELECT p.subject_id, p.gender, p.dob,
    max(CASE WHEN p.dod IS NOT NULL AND p.dod <= a.dischtime THEN 1 ELSE 0 END) AS mortality,
    1 AS has_sepsis
  FROM admissions a
  JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
  JOIN patients p ON p.subject_id = a.subject_id
  GROUP BY p.subject_id, p.gender, p.dob
),
controls AS (
  SELECT p.subject_id, p.gender, p.dob, 0 AS mortality, 0 AS has_sepsis
  FROM patients p
  WHERE p.subject_id IN (SELECT subject_id FROM admissions)
    AND p.subject_id NOT IN (SELECT subject_id FROM cases)
),
people AS (SELECT * FROM cases UNION ALL SELECT * FROM controls),
vit AS (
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
),
lab AS (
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
SELECT c.subject_id, c.gender, CAST(CASE WHEN TIMESTAMP '2136-01-01 00:00:00' >= c.dob THEN (year(TIMESTAMP '2136-01-01 00:00:00') - year(c.dob)) - (CASE WHEN strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') < strftime(c.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(c.dob) - year(TIMESTAMP '2136-01-01 00:00:00')) - (CASE WHEN strftime(c.dob, '%m%d%H%M%S%f') < strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age, c.has_sepsis, c.mortality,
  coalesce(v.heart_rate, 80.0) AS heart_rate, coalesce(v.temperature, 37.0) AS temperature, coalesce(v.respiratory_rate, 18.0) AS respiratory_rate, coalesce(v.systolic_bp, 120.0) AS systolic_bp, coalesce(v.diastolic_bp, 80.0) AS diastolic_bp, coalesce(v.spo2, 96.0) AS spo2, coalesce(l.sodium, 140.0) AS sodium, coalesce(l.potassium, 4.0) AS potassium, coalesce(l.creatinine, 1.0) AS creatinine, coalesce(l.wbc, 8.0) AS wbc, coalesce(l.lactate, 1.2) AS lactate, coalesce(l.platelets, 250.0) AS platelets
FROM people c LEFT JOIN vit v ON v.subject_id = c.subject_id LEFT JOIN lab l ON l.subject_id = c.subject_id
