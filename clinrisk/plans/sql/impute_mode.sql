-- Admission text attributes with missing values replaced by the most frequent value.
SELECT hadm_id, coalesce(language, coalesce((SELECT language FROM admissions WHERE language IS NOT NULL GROUP BY language ORDER BY count(*) DESC, language LIMIT 1), 'Unknown')) AS language, coalesce(religion, coalesce((SELECT religion FROM admissions WHERE religion IS NOT NULL GROUP BY religion ORDER BY count(*) DESC, religion LIMIT 1), 'Unknown')) AS religion, coalesce(marital_status, coalesce((SELECT marital_status FROM admissions WHERE marital_status IS NOT NULL GROUP BY marital_status ORDER BY count(*) DESC, marital_status LIMIT 1), 'Unknown')) AS marital_status, coalesce(ethnicity, coalesce((SELECT ethnicity FROM admissions WHERE ethnicity IS NOT NULL GROUP BY ethnicity ORDER BY count(*) DESC, ethnicity LIMIT 1), 'Unknown')) AS ethnicity, coalesce(admission_type, coalesce((SELECT admission_type FROM admissions WHERE admission_type IS NOT NULL GROUP BY admission_type ORDER BY count(*) DESC, admission_type LIMIT 1), 'Unknown')) AS admission_type FROM admissions
