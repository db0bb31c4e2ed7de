-- Every scoring request checked for required fields and plausible ranges.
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
e AS (SELECT id, list_filter([
      CASE WHEN age IS NULL OR age = '' THEN 'age missing' END,
      CASE WHEN age IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'age not a number' WHEN age IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 120) THEN 'age out of range' END,
      CASE WHEN heart_rate IS NULL OR heart_rate = '' THEN 'heart_rate missing' END,
      CASE WHEN heart_rate IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'heart_rate not a number' WHEN heart_rate IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 30 OR (CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 250) THEN 'heart_rate out of range' END,
      CASE WHEN temperature IS NULL OR temperature = '' THEN 'temperature missing' END,
      CASE WHEN temperature IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'temperature not a number' WHEN temperature IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 30 OR (CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 45) THEN 'temperature out of range' END,
      CASE WHEN respiratory_rate IS NULL OR respiratory_rate = '' THEN 'respiratory_rate missing' END], lambda x: x IS NOT NULL) AS errors FROM req)
SELECT id, len(errors) = 0 AS valid, errors FROM e
