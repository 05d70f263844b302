-- Distinct landed lines with fewer than 21 fields, blank or short
WITH d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
s AS (SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS n_fields FROM d)
SELECT file_name, line_no, loaded_at, value, CAST(n_fields AS INTEGER) AS n_fields,
       CASE WHEN regexp_full_match(value, '^[ ' || chr(9) || chr(13) || ']*$') THEN 'blank' ELSE 'short' END AS reason
FROM s WHERE n_fields < 21
