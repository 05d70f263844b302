-- Pearson correlation of every pair of record attributes over the complete records
WITH v AS (UNPIVOT (SELECT * EXCLUDE (label_code) FROM bank_records) ON COLUMNS('^c[0-9]+$') INTO NAME name VALUE value),
complete AS (SELECT row_id FROM v GROUP BY row_id HAVING count(*) = 20),
used AS (SELECT row_id, name, CAST(substr(name, 2) AS INTEGER) AS i, value FROM v SEMI JOIN complete USING (row_id))
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n_rows, corr(b.value, a.value) AS correlation
FROM used a JOIN used b ON a.row_id = b.row_id AND a.i < b.i GROUP BY ALL
