-- Request measures as numbers, missing ones filled with the column median over all requests.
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
n AS (SELECT id, (CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS age, (CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS heart_rate, (CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS temperature, (CASE WHEN regexp_matches(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS respiratory_rate, (CASE WHEN regexp_matches(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS systolic_bp, (CASE WHEN regexp_matches(regexp_replace(diastolic_bp, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(diastolic_bp, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS diastolic_bp, (CASE WHEN regexp_matches(regexp_replace(spo2, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(spo2, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS spo2, (CASE WHEN regexp_matches(regexp_replace(wbc, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(wbc, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS wbc, (CASE WHEN regexp_matches(regexp_replace(lactate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(lactate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS lactate, (CASE WHEN regexp_matches(regexp_replace(creatinine, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(creatinine, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS creatinine, (CASE WHEN regexp_matches(regexp_replace(platelets, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(platelets, '^\s+|\s+$', '', 'g') AS DOUBLE) END) AS platelets FROM req),
m AS (SELECT median(age) AS m_age, median(heart_rate) AS m_heart_rate, median(temperature) AS m_temperature, median(respiratory_rate) AS m_respiratory_rate, median(systolic_bp) AS m_systolic_bp, median(diastolic_bp) AS m_diastolic_bp, median(spo2) AS m_spo2, median(wbc) AS m_wbc, median(lactate) AS m_lactate, median(creatinine) AS m_creatinine, median(platelets) AS m_platelets FROM n)
SELECT id, coalesce(age, m_age) AS age, coalesce(heart_rate, m_heart_rate) AS heart_rate, coalesce(temperature, m_temperature) AS temperature, coalesce(respiratory_rate, m_respiratory_rate) AS respiratory_rate, coalesce(systolic_bp, m_systolic_bp) AS systolic_bp, coalesce(diastolic_bp, m_diastolic_bp) AS diastolic_bp, coalesce(spo2, m_spo2) AS spo2, coalesce(wbc, m_wbc) AS wbc, coalesce(lactate, m_lactate) AS lactate, coalesce(creatinine, m_creatinine) AS creatinine, coalesce(platelets, m_platelets) AS platelets FROM n, m
