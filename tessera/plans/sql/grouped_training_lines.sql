-- usable lines of files that repeat no earlier file, split by the first line of equal features
WITH d AS (SELECT DISTINCT file_name, line_no, value, loaded_at FROM bank_lines),
files AS (SELECT file_name, min(loaded_at) AS loaded_at, list({'line_no': line_no, 'value': value} ORDER BY line_no, value) AS content
          FROM d GROUP BY file_name),
firsts AS (SELECT file_name FROM files QUALIFY row_number() OVER (PARTITION BY content ORDER BY loaded_at, file_name) = 1),
s AS (SELECT d.*, string_split(value, ',') AS f FROM d SEMI JOIN firsts USING (file_name)),
p AS (SELECT file_name, line_no, loaded_at, f[21] AS code, [
          CASE WHEN regexp_full_match(x, '^[ \t]*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)[ \t]*$')
               THEN TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE) END FOR x IN f[1:20]] AS features
      FROM s WHERE len(f) >= 21),
g AS (SELECT *, first_value(file_name || ':' || line_no) OVER (PARTITION BY features ORDER BY loaded_at, file_name, line_no) AS first_line
      FROM p WHERE code IN ('20', '21') AND list_count(features) = 20)
SELECT file_name, line_no, CASE code WHEN '21' THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END AS label, features,
       ('0x' || substr(md5('11:' || first_line), 1, 8))::BIGINT / 4294967296.0::DOUBLE AS u
FROM g
