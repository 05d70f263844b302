-- count, min, max and mean of each k-means column over complete rows
WITH used AS (SELECT * FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL)
SELECT 'c0' AS column, 0 AS position, count(*) AS n, min(c0) AS min, max(c0) AS max, avg(c0) AS mean FROM used
UNION ALL
SELECT 'c1' AS column, 1 AS position, count(*) AS n, min(c1) AS min, max(c1) AS max, avg(c1) AS mean FROM used
UNION ALL
SELECT 'c2' AS column, 2 AS position, count(*) AS n, min(c2) AS min, max(c2) AS max, avg(c2) AS mean FROM used
UNION ALL
SELECT 'c3' AS column, 3 AS position, count(*) AS n, min(c3) AS min, max(c3) AS max, avg(c3) AS mean FROM used
UNION ALL
SELECT 'c4' AS column, 4 AS position, count(*) AS n, min(c4) AS min, max(c4) AS max, avg(c4) AS mean FROM used
UNION ALL
SELECT 'c5' AS column, 5 AS position, count(*) AS n, min(c5) AS min, max(c5) AS max, avg(c5) AS mean FROM used
UNION ALL
SELECT 'c7' AS column, 6 AS position, count(*) AS n, min(c7) AS min, max(c7) AS max, avg(c7) AS mean FROM used
UNION ALL
SELECT 'c8' AS column, 7 AS position, count(*) AS n, min(c8) AS min, max(c8) AS max, avg(c8) AS mean FROM used
UNION ALL
SELECT 'c9' AS column, 8 AS position, count(*) AS n, min(c9) AS min, max(c9) AS max, avg(c9) AS mean FROM used
UNION ALL
SELECT 'c10' AS column, 9 AS position, count(*) AS n, min(c10) AS min, max(c10) AS max, avg(c10) AS mean FROM used
UNION ALL
SELECT 'c14' AS column, 10 AS position, count(*) AS n, min(c14) AS min, max(c14) AS max, avg(c14) AS mean FROM used
UNION ALL
SELECT 'c15' AS column, 11 AS position, count(*) AS n, min(c15) AS min, max(c15) AS max, avg(c15) AS mean FROM used
UNION ALL
SELECT 'c16' AS column, 12 AS position, count(*) AS n, min(c16) AS min, max(c16) AS max, avg(c16) AS mean FROM used
UNION ALL
SELECT 'c17' AS column, 13 AS position, count(*) AS n, min(c17) AS min, max(c17) AS max, avg(c17) AS mean FROM used
UNION ALL
SELECT 'c18' AS column, 14 AS position, count(*) AS n, min(c18) AS min, max(c18) AS max, avg(c18) AS mean FROM used
UNION ALL
SELECT 'c19' AS column, 15 AS position, count(*) AS n, min(c19) AS min, max(c19) AS max, avg(c19) AS mean FROM used
