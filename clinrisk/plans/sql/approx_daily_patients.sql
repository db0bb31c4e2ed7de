-- Distinct patients and rows with chart readings per day.
SELECT CAST(charttime AS DATE) AS chart_date, count(DISTINCT subject_id) AS patients, count(*) AS rows
FROM chartevents GROUP BY CAST(charttime AS DATE)
