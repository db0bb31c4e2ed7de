-- Balanced row weights for the admission label.
WITH sep AS (
  SELECT DISTINCT subject_id, hadm_id FROM diagnoses_icd WHERE upper(regexp_replace(icd9_code, '[.\s]', '', 'g')) IN ('038', '78552', '99591', '99592')
),
lab AS (
  SELECT a.hadm_id, CASE WHEN s.hadm_id IS NOT NULL THEN 1 ELSE 0 END AS sepsis_label
  FROM admissions a LEFT JOIN sep s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
),
split AS (
  SELECT hadm_id, sepsis_label, (('0x' || substr(md5('42:' || hadm_id), 1, 8))::BIGINT / 4294967296.0) AS u,
    CASE WHEN row_number() OVER (PARTITION BY sepsis_label ORDER BY (('0x' || substr(md5('42:' || hadm_id), 1, 8))::BIGINT / 4294967296.0), hadm_id)
              <= round(0.25 * count(*) OVER (PARTITION BY sepsis_label)) THEN 'test' ELSE 'train' END AS split
  FROM lab
),
sizes AS (SELECT sepsis_label, count(*) AS s FROM lab GROUP BY sepsis_label),
tot AS (SELECT sum(s) AS n, count(*) AS k FROM sizes)
SELECT l.hadm_id, l.sepsis_label, tot.n / (tot.k * sizes.s)::DOUBLE AS weight
FROM lab l JOIN sizes ON sizes.sepsis_label = l.sepsis_label CROSS JOIN tot
