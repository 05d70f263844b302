-- landed files whose set of lines equals that of an earlier file
WITH d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
f AS (SELECT file_name, min(loaded_at) AS loaded_at, count(*) AS n_lines,
             list({'line_no': line_no, 'value': value} ORDER BY line_no, value) AS content FROM d GROUP BY file_name),
r AS (SELECT *, first_value(file_name) OVER w AS original_file, first_value(loaded_at) OVER w AS original_loaded_at
      FROM f WINDOW w AS (PARTITION BY content ORDER BY loaded_at, file_name))
SELECT file_name, loaded_at, original_file, original_loaded_at, n_lines FROM r WHERE file_name <> original_file
