-- Per landed file: rows, distinct lines, short lines, lines valid per preset
WITH rows_per_file AS (SELECT file_name, count(*) AS n_rows FROM bank_lines GROUP BY file_name),
d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
s AS (SELECT *, string_split(value, ',') AS f, len(string_split(value, ',')) AS n_fields FROM d)
SELECT s.file_name, min(loaded_at) AS loaded_at, any_value(r.n_rows) AS n_rows, count(*) AS n_lines,
       count(*) FILTER (WHERE n_fields < 21) AS n_short,
       count(*) FILTER (WHERE n_fields >= 21 AND coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[7], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[8], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[12], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[13], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[14], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false)) AS n_valid_svm,
       count(*) FILTER (WHERE n_fields >= 21 AND coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[7], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false)) AS n_valid_tree,
       count(*) FILTER (WHERE n_fields >= 21 AND coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false)) AS n_valid_logreg,
       count(*) FILTER (WHERE n_fields >= 21 AND coalesce(regexp_full_match(f[1], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[2], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[3], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[4], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[5], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[6], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[8], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[9], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[10], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[11], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[15], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[16], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[17], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[18], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[19], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false) AND coalesce(regexp_full_match(f[20], '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$'), false)) AS n_valid_kmeans
FROM s JOIN rows_per_file r ON r.file_name = s.file_name GROUP BY s.file_name
