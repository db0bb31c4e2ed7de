-- Diagnosis rows that carry a code.
SELECT row_id, subject_id, hadm_id, seq_num, icd9_code FROM diagnoses_icd WHERE icd9_code IS NOT NULL
