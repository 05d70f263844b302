-- New landed lines scaled with the typed records' k-means bounds, unclipped
WITH used AS (SELECT * FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL),
b AS (SELECT min(c0) AS mn_c0, max(c0) AS mx_c0, min(c1) AS mn_c1, max(c1) AS mx_c1, min(c2) AS mn_c2, max(c2) AS mx_c2, min(c3) AS mn_c3, max(c3) AS mx_c3, min(c4) AS mn_c4, max(c4) AS mx_c4, min(c5) AS mn_c5, max(c5) AS mx_c5, min(c7) AS mn_c7, max(c7) AS mx_c7, min(c8) AS mn_c8, max(c8) AS mx_c8, min(c9) AS mn_c9, max(c9) AS mx_c9, min(c10) AS mn_c10, max(c10) AS mx_c10, min(c14) AS mn_c14, max(c14) AS mx_c14, min(c15) AS mn_c15, max(c15) AS mx_c15, min(c16) AS mn_c16, max(c16) AS mx_c16, min(c17) AS mn_c17, max(c17) AS mx_c17, min(c18) AS mn_c18, max(c18) AS mx_c18, min(c19) AS mn_c19, max(c19) AS mx_c19 FROM used),
d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
s AS (SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS n_fields FROM d),
v AS (SELECT file_name, line_no, CASE WHEN coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[1], ' ' || chr(9)) AS DOUBLE) END AS x0, CASE WHEN coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[2], ' ' || chr(9)) AS DOUBLE) END AS x1, CASE WHEN coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[3], ' ' || chr(9)) AS DOUBLE) END AS x2, CASE WHEN coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[4], ' ' || chr(9)) AS DOUBLE) END AS x3, CASE WHEN coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[5], ' ' || chr(9)) AS DOUBLE) END AS x4, CASE WHEN coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[6], ' ' || chr(9)) AS DOUBLE) END AS x5, CASE WHEN coalesce(regexp_full_match(f[8], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[8], ' ' || chr(9)) AS DOUBLE) END AS x7, CASE WHEN coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[9], ' ' || chr(9)) AS DOUBLE) END AS x8, CASE WHEN coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[10], ' ' || chr(9)) AS DOUBLE) END AS x9, CASE WHEN coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[11], ' ' || chr(9)) AS DOUBLE) END AS x10, CASE WHEN coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[15], ' ' || chr(9)) AS DOUBLE) END AS x14, CASE WHEN coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[16], ' ' || chr(9)) AS DOUBLE) END AS x15, CASE WHEN coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[17], ' ' || chr(9)) AS DOUBLE) END AS x16, CASE WHEN coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[18], ' ' || chr(9)) AS DOUBLE) END AS x17, CASE WHEN coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[19], ' ' || chr(9)) AS DOUBLE) END AS x18, CASE WHEN coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) THEN CAST(trim(f[20], ' ' || chr(9)) AS DOUBLE) END AS x19 FROM s WHERE n_fields >= 21 AND coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[8], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false))
SELECT file_name, line_no, [CASE WHEN mx_c0 = mn_c0 THEN 0.5 ELSE (x0 - mn_c0) / (mx_c0 - mn_c0) END, CASE WHEN mx_c1 = mn_c1 THEN 0.5 ELSE (x1 - mn_c1) / (mx_c1 - mn_c1) END, CASE WHEN mx_c2 = mn_c2 THEN 0.5 ELSE (x2 - mn_c2) / (mx_c2 - mn_c2) END, CASE WHEN mx_c3 = mn_c3 THEN 0.5 ELSE (x3 - mn_c3) / (mx_c3 - mn_c3) END, CASE WHEN mx_c4 = mn_c4 THEN 0.5 ELSE (x4 - mn_c4) / (mx_c4 - mn_c4) END, CASE WHEN mx_c5 = mn_c5 THEN 0.5 ELSE (x5 - mn_c5) / (mx_c5 - mn_c5) END, CASE WHEN mx_c7 = mn_c7 THEN 0.5 ELSE (x7 - mn_c7) / (mx_c7 - mn_c7) END, CASE WHEN mx_c8 = mn_c8 THEN 0.5 ELSE (x8 - mn_c8) / (mx_c8 - mn_c8) END, CASE WHEN mx_c9 = mn_c9 THEN 0.5 ELSE (x9 - mn_c9) / (mx_c9 - mn_c9) END, CASE WHEN mx_c10 = mn_c10 THEN 0.5 ELSE (x10 - mn_c10) / (mx_c10 - mn_c10) END, CASE WHEN mx_c14 = mn_c14 THEN 0.5 ELSE (x14 - mn_c14) / (mx_c14 - mn_c14) END, CASE WHEN mx_c15 = mn_c15 THEN 0.5 ELSE (x15 - mn_c15) / (mx_c15 - mn_c15) END, CASE WHEN mx_c16 = mn_c16 THEN 0.5 ELSE (x16 - mn_c16) / (mx_c16 - mn_c16) END, CASE WHEN mx_c17 = mn_c17 THEN 0.5 ELSE (x17 - mn_c17) / (mx_c17 - mn_c17) END, CASE WHEN mx_c18 = mn_c18 THEN 0.5 ELSE (x18 - mn_c18) / (mx_c18 - mn_c18) END, CASE WHEN mx_c19 = mn_c19 THEN 0.5 ELSE (x19 - mn_c19) / (mx_c19 - mn_c19) END]::DOUBLE[] AS scaled
FROM v CROSS JOIN b
