-- Groups of two or more records equal in every attribute and code (null equals null)
SELECT min(row_id) AS group_id, count(*) AS n_rows, list(row_id ORDER BY row_id) AS row_ids
FROM bank_records GROUP BY c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19, label_code HAVING count(*) >= 2
