-- Null, non-null and empty-string counts of every record column
SELECT 'c0' AS column, count(*) - count(c0) AS n_null, count(c0) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c1' AS column, count(*) - count(c1) AS n_null, count(c1) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c2' AS column, count(*) - count(c2) AS n_null, count(c2) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c3' AS column, count(*) - count(c3) AS n_null, count(c3) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c4' AS column, count(*) - count(c4) AS n_null, count(c4) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c5' AS column, count(*) - count(c5) AS n_null, count(c5) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c6' AS column, count(*) - count(c6) AS n_null, count(c6) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c7' AS column, count(*) - count(c7) AS n_null, count(c7) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c8' AS column, count(*) - count(c8) AS n_null, count(c8) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c9' AS column, count(*) - count(c9) AS n_null, count(c9) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c10' AS column, count(*) - count(c10) AS n_null, count(c10) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c11' AS column, count(*) - count(c11) AS n_null, count(c11) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c12' AS column, count(*) - count(c12) AS n_null, count(c12) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c13' AS column, count(*) - count(c13) AS n_null, count(c13) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c14' AS column, count(*) - count(c14) AS n_null, count(c14) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c15' AS column, count(*) - count(c15) AS n_null, count(c15) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c16' AS column, count(*) - count(c16) AS n_null, count(c16) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c17' AS column, count(*) - count(c17) AS n_null, count(c17) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c18' AS column, count(*) - count(c18) AS n_null, count(c18) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'c19' AS column, count(*) - count(c19) AS n_null, count(c19) AS n_non_null, 0::BIGINT AS n_empty FROM bank_records
UNION ALL
SELECT 'label_code' AS column, count(*) - count(label_code) AS n_null, count(label_code) AS n_non_null, count(*) FILTER (WHERE label_code = '') AS n_empty FROM bank_records
