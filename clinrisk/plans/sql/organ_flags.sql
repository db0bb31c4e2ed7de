-- Per admission: six organ-dysfunction flags, their count and a bilirubin score.
WITH ch AS (
  SELECT hadm_id, avg(CASE WHEN itemid = 930006 THEN valuenum END) AS map_item,
    avg(CASE WHEN itemid = 930004 THEN valuenum END) AS gcs,
    avg(CASE WHEN itemid IN (51, 442, 455, 6701, 220179, 220050) THEN valuenum END) AS sbp,
    avg(CASE WHEN itemid IN (8368, 8440, 8441, 8555, 220180, 220051) THEN valuenum END) AS dbp
  FROM (SELECT DISTINCT row_id, hadm_id, itemid, valuenum FROM chartevents
        WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum) AND (error IS NULL OR error <> 1)
          AND itemid IN (930006, 930004, 51, 442, 455, 6701, 220179, 220050, 8368, 8440, 8441, 8555, 220180, 220051))
  GROUP BY hadm_id
),
lb AS (
  SELECT hadm_id, avg(CASE WHEN itemid IN (51265, 51237) THEN valuenum END) AS platelets,
    avg(CASE WHEN itemid IN (50971, 50868) THEN valuenum END) AS creatinine,
    avg(CASE WHEN itemid IN (SELECT itemid FROM d_labitems WHERE label = 'Bilirubin, Total') THEN valuenum END) AS bilirubin
  FROM labevents WHERE hadm_id IS NOT NULL AND valuenum IS NOT NULL AND NOT isnan(valuenum)
  GROUP BY hadm_id
),
j AS (
  SELECT a.hadm_id, lb.platelets, lb.creatinine, lb.bilirubin, ch.gcs,
    coalesce(ch.map_item, ch.dbp + (ch.sbp - ch.dbp) / 3) AS mp
  FROM admissions a LEFT JOIN ch ON ch.hadm_id = a.hadm_id LEFT JOIN lb ON lb.hadm_id = a.hadm_id
),
f AS (
  SELECT hadm_id, 0 AS low_pf, (CASE WHEN platelets < 150 THEN 1 ELSE 0 END) AS low_platelets, (CASE WHEN bilirubin >= 1.2 THEN 1 ELSE 0 END) AS high_bilirubin,
    (CASE WHEN mp < 70 THEN 1 ELSE 0 END) AS low_map, (CASE WHEN gcs < 15 THEN 1 ELSE 0 END) AS low_gcs, (CASE WHEN creatinine >= 1.2 THEN 1 ELSE 0 END) AS high_creatinine,
    CASE WHEN bilirubin IS NULL THEN 0 WHEN bilirubin < 1.2 THEN 0 WHEN bilirubin <= 1.9 THEN 1 WHEN bilirubin <= 5.9 THEN 2
         WHEN bilirubin <= 11.9 THEN 3 ELSE 4 END AS bilirubin_score
  FROM j
)
SELECT hadm_id, low_pf, low_platelets, high_bilirubin, low_map, low_gcs, high_creatinine,
  low_pf + low_platelets + high_bilirubin + low_map + low_gcs + high_creatinine AS organ_count, bilirubin_score
FROM f
