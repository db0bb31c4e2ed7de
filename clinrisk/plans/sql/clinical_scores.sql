-- Platelet and creatinine scores and a two-term qSOFA total for every scoring request.
WITH p AS (SELECT DISTINCT * FROM predictions),
req AS (
  SELECT id, patient_id, risk_probability,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.age') END AS age,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.heart_rate') END AS heart_rate,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.temperature') END AS temperature,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.respiratory_rate') END AS respiratory_rate,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.systolic_bp') END AS systolic_bp,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.diastolic_bp') END AS diastolic_bp,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.spo2') END AS spo2,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.wbc') END AS wbc,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.lactate') END AS lactate,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.creatinine') END AS creatinine,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.platelets') END AS platelets,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.gender') END AS gender,
    CASE WHEN json_valid(request_payload) THEN json_extract_string(request_payload, '$.admission_type') END AS admission_type
  FROM p
),
n AS (SELECT id, (CASE WHEN regexp_matches(regexp_replace(platelets, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(platelets, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS pl, (CASE WHEN regexp_matches(regexp_replace(creatinine, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(creatinine, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS cr, (CASE WHEN regexp_matches(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS rr,
             (CASE WHEN regexp_matches(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS sbp FROM req)
SELECT id,
  CASE WHEN pl IS NULL THEN NULL WHEN pl >= 150 THEN 0 WHEN pl >= 100 THEN 1 WHEN pl >= 50 THEN 2 WHEN pl >= 20 THEN 3 ELSE 4 END AS platelet_score,
  CASE WHEN cr IS NULL THEN NULL WHEN cr < 1.2 THEN 0 WHEN cr <= 1.9 THEN 1 WHEN cr <= 3.4 THEN 2 WHEN cr <= 4.9 THEN 3 ELSE 4 END AS creatinine_score,
  (CASE WHEN rr >= 22 THEN 1 ELSE 0 END) + (CASE WHEN sbp <= 100 THEN 1 ELSE 0 END) AS qsofa_total
FROM n
