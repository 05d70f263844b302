-- Typed records from every distinct landed line with at least 21 fields
WITH d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
s AS (SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS n_fields FROM d)
SELECT file_name, line_no, loaded_at, CAST(n_fields AS INTEGER) AS n_fields, CASE WHEN coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[1], ' ' || chr(9)) AS DOUBLE) END AS c0, CASE WHEN coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[2], ' ' || chr(9)) AS DOUBLE) END AS c1, CASE WHEN coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[3], ' ' || chr(9)) AS DOUBLE) END AS c2, CASE WHEN coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[4], ' ' || chr(9)) AS DOUBLE) END AS c3, CASE WHEN coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[5], ' ' || chr(9)) AS DOUBLE) END AS c4, CASE WHEN coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[6], ' ' || chr(9)) AS DOUBLE) END AS c5, CASE WHEN coalesce(regexp_full_match(f[7], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[7], ' ' || chr(9)) AS DOUBLE) END AS c6, CASE WHEN coalesce(regexp_full_match(f[8], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[8], ' ' || chr(9)) AS DOUBLE) END AS c7, CASE WHEN coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[9], ' ' || chr(9)) AS DOUBLE) END AS c8, CASE WHEN coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[10], ' ' || chr(9)) AS DOUBLE) END AS c9, CASE WHEN coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[11], ' ' || chr(9)) AS DOUBLE) END AS c10, CASE WHEN coalesce(regexp_full_match(f[12], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[12], ' ' || chr(9)) AS DOUBLE) END AS c11, CASE WHEN coalesce(regexp_full_match(f[13], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[13], ' ' || chr(9)) AS DOUBLE) END AS c12, CASE WHEN coalesce(regexp_full_match(f[14], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[14], ' ' || chr(9)) AS DOUBLE) END AS c13, CASE WHEN coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[15], ' ' || chr(9)) AS DOUBLE) END AS c14, CASE WHEN coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[16], ' ' || chr(9)) AS DOUBLE) END AS c15, CASE WHEN coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[17], ' ' || chr(9)) AS DOUBLE) END AS c16, CASE WHEN coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[18], ' ' || chr(9)) AS DOUBLE) END AS c17, CASE WHEN coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[19], ' ' || chr(9)) AS DOUBLE) END AS c18, CASE WHEN coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[20], ' ' || chr(9)) AS DOUBLE) END AS c19, f[21] AS label_code
FROM s WHERE n_fields >= 21
