-- Human-readable report fields for each scored request.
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
feat0 AS (
  SELECT id, coalesce((CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 50.0) AS age,
    CASE WHEN upper(gender) = 'M' THEN 1 ELSE 0 END AS gender_m,
    CASE WHEN upper(admission_type) = 'EMERGENCY' THEN 1 ELSE 0 END AS emergency,
    CASE WHEN upper(admission_type) = 'URGENT' THEN 1 ELSE 0 END AS urgent,
    coalesce((CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 80.0) AS heart_rate, coalesce((CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 37.0) AS temperature, coalesce((CASE WHEN regexp_matches(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(respiratory_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 18.0) AS respiratory_rate, coalesce((CASE WHEN regexp_matches(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(systolic_bp, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 120.0) AS systolic_bp, coalesce((CASE WHEN regexp_matches(regexp_replace(diastolic_bp, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(diastolic_bp, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 80.0) AS diastolic_bp, coalesce((CASE WHEN regexp_matches(regexp_replace(wbc, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(wbc, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 8.0) AS wbc, coalesce((CASE WHEN regexp_matches(regexp_replace(lactate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(lactate, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 1.5) AS lactate, coalesce((CASE WHEN regexp_matches(regexp_replace(creatinine, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(creatinine, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 1.0) AS creatinine, coalesce((CASE WHEN regexp_matches(regexp_replace(platelets, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(platelets, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 250.0) AS platelets, coalesce((CASE WHEN regexp_matches(regexp_replace(spo2, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(spo2, '^\s+|\s+$', '', 'g') AS DOUBLE) END), 96.0) AS spo2
  FROM req WHERE len(list_filter([
      CASE WHEN age IS NULL OR age = '' THEN 'age missing' END,
      CASE WHEN age IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'age not a number' WHEN age IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 0 OR (CASE WHEN regexp_matches(regexp_replace(age, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(age, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 120) THEN 'age out of range' END,
      CASE WHEN heart_rate IS NULL OR heart_rate = '' THEN 'heart_rate missing' END,
      CASE WHEN heart_rate IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'heart_rate not a number' WHEN heart_rate IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 30 OR (CASE WHEN regexp_matches(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(heart_rate, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 250) THEN 'heart_rate out of range' END,
      CASE WHEN temperature IS NULL OR temperature = '' THEN 'temperature missing' END,
      CASE WHEN temperature IS NOT NULL AND (CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) IS NULL THEN 'temperature not a number' WHEN temperature IS NOT NULL AND ((CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) < 30 OR (CASE WHEN regexp_matches(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN CAST(regexp_replace(temperature, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 45) THEN 'temperature out of range' END,
      CASE WHEN respiratory_rate IS NULL OR respiratory_rate = '' THEN 'respiratory_rate missing' END], lambda x: x IS NOT NULL)) = 0
),
feat AS (
  SELECT *,
    diastolic_bp + (systolic_bp - diastolic_bp) / 3 AS map,
    CASE WHEN heart_rate < 60 OR heart_rate > 100 THEN 1 ELSE 0 END AS hr_abnormal,
    CASE WHEN temperature < 36 OR temperature > 38 THEN 1 ELSE 0 END AS temp_abnormal,
    CASE WHEN respiratory_rate < 12 OR respiratory_rate > 20 THEN 1 ELSE 0 END AS rr_abnormal,
    CASE WHEN wbc < 4 OR wbc > 11 THEN 1 ELSE 0 END AS wbc_abnormal,
    CASE WHEN lactate > 2 THEN 1 ELSE 0 END AS lactate_abnormal,
    (CASE WHEN respiratory_rate >= 22 THEN 1 ELSE 0 END) + (CASE WHEN systolic_bp <= 100 THEN 1 ELSE 0 END) AS qsofa_score,
    (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
      + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) AS sirs_score,
    CASE WHEN (CASE WHEN temperature >= 38 OR temperature <= 36 THEN 1 ELSE 0 END) + (CASE WHEN heart_rate >= 90 THEN 1 ELSE 0 END)
      + (CASE WHEN respiratory_rate >= 20 THEN 1 ELSE 0 END) + (CASE WHEN wbc >= 12 OR wbc <= 4 THEN 1 ELSE 0 END) >= 2 THEN 1 ELSE 0 END AS meets_sirs,
    CASE WHEN age <= 30 THEN 0 WHEN age <= 50 THEN 1 WHEN age <= 65 THEN 2 WHEN age <= 80 THEN 3 ELSE 4 END AS age_group
  FROM feat0
)
SELECT f.id,
  CASE WHEN gender_m = 1 THEN 'Male' ELSE 'Female' END AS gender,
  CASE WHEN emergency = 1 THEN 'Emergency' WHEN urgent = 1 THEN 'Urgent' ELSE 'Elective/Other' END AS admission,
  printf('%.0f', heart_rate) || ' bpm' AS heart_rate,
  printf('%.1f', temperature) || ' °C' AS temperature,
  printf('%.0f', respiratory_rate) || ' /min' AS respiratory_rate,
  printf('%.0f', systolic_bp) || '/' || printf('%.0f', diastolic_bp) || ' mmHg' AS blood_pressure,
  printf('%.1f', wbc) || ' K/uL' AS wbc,
  printf('%.1f', lactate) || ' mmol/L' AS lactate,
  printf('%.2f', creatinine) || ' mg/dL' AS creatinine,
  printf('%.0f', platelets) || ' K/uL' AS platelets,
  printf('%.1f', round_even(p.risk_probability * 100, 1)) || '%' AS risk_percent,
  CASE WHEN p.risk_probability > 0.8 THEN 'High' WHEN p.risk_probability > 0.6 THEN 'Medium' ELSE 'Low' END AS confidence
FROM feat f JOIN p ON p.id = f.id
