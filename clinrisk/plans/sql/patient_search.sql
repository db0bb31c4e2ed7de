-- Patients whose id holds the digits 12, with age, risk level and time of the last prediction.
WITH lp AS (
  SELECT patient_id, arg_max(risk_probability, (prediction_timestamp, id)) AS p, max(prediction_timestamp) AS last_prediction
  FROM predictions GROUP BY patient_id
)
SELECT pt.subject_id, CAST(CASE WHEN TIMESTAMP '2136-01-01 00:00:00' >= pt.dob THEN (year(TIMESTAMP '2136-01-01 00:00:00') - year(pt.dob)) - (CASE WHEN strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') < strftime(pt.dob, '%m%d%H%M%S%f') THEN 1 ELSE 0 END) ELSE -((year(pt.dob) - year(TIMESTAMP '2136-01-01 00:00:00')) - (CASE WHEN strftime(pt.dob, '%m%d%H%M%S%f') < strftime(TIMESTAMP '2136-01-01 00:00:00', '%m%d%H%M%S%f') THEN 1 ELSE 0 END)) END AS INTEGER) AS age,
  CASE WHEN lp.p < 0.3 THEN 'Low Risk' WHEN lp.p < 0.7 THEN 'Medium Risk' WHEN lp.p IS NOT NULL THEN 'High Risk' END AS risk_level,
  lp.last_prediction
FROM patients pt LEFT JOIN lp ON lp.patient_id = pt.subject_id
WHERE contains(CAST(pt.subject_id AS VARCHAR), '12')
