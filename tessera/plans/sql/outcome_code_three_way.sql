-- Outcome code to class: '20' -> 0, '21' -> 1, anything else (null included) -> 2
SELECT row_id, label_code, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label
FROM bank_records
