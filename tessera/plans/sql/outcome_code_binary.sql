-- Outcome code to class: '20' -> 0, anything else (null included) -> 1
SELECT row_id, label_code, CASE WHEN label_code = '20' THEN 0.0 ELSE 1.0 END AS label
FROM bank_records
