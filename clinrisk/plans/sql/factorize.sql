-- Admission diagnosis text encoded by order of first appearance (by admission id).
WITH firsts AS (SELECT diagnosis, min(hadm_id) AS first FROM admissions WHERE diagnosis IS NOT NULL GROUP BY diagnosis),
codes AS (SELECT diagnosis, (row_number() OVER (ORDER BY first) - 1)::INTEGER AS code FROM firsts)
SELECT a.hadm_id, coalesce(c.code, -1) AS diagnosis_code FROM admissions a LEFT JOIN codes c ON c.diagnosis = a.diagnosis
