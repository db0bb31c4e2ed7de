-- Finished ICU stays with length of stay in fractional hours.
SELECT subject_id, hadm_id, icustay_id, first_careunit, last_careunit, first_wardid, last_wardid, intime, outtime,
  (epoch_us(outtime) - epoch_us(intime)) // 1000000 / 3600.0 AS los_hours
FROM icustays WHERE outtime IS NOT NULL
