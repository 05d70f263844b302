-- Rows per raw outcome code (null its own code) with both class mappings
SELECT label_code, count(*) AS n_rows, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label3, CASE WHEN label_code = '20' THEN 0.0 ELSE 1.0 END AS label2
FROM bank_records GROUP BY label_code
