-- Training, test, total and class-2 counts of each classifier preset's split
WITH r AS (SELECT *, CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label3 FROM bank_records)
SELECT 'svm' AS preset, 0.5::DOUBLE AS fraction,
       count(*) FILTER (WHERE u < 0.5) AS n_train, count(*) FILTER (WHERE u >= 0.5) AS n_test,
       count(*) AS n_total, count(*) FILTER (WHERE label3 = 2.0) AS n_class2
FROM r WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c11 IS NOT NULL AND c12 IS NOT NULL AND c13 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL
UNION ALL
SELECT 'tree' AS preset, 0.7::DOUBLE AS fraction,
       count(*) FILTER (WHERE u < 0.7) AS n_train, count(*) FILTER (WHERE u >= 0.7) AS n_test,
       count(*) AS n_total, count(*) FILTER (WHERE label3 = 2.0) AS n_class2
FROM r WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL
UNION ALL
SELECT 'logreg' AS preset, 0.6::DOUBLE AS fraction,
       count(*) FILTER (WHERE u < 0.6) AS n_train, count(*) FILTER (WHERE u >= 0.6) AS n_test,
       count(*) AS n_total, count(*) FILTER (WHERE label3 = 2.0) AS n_class2
FROM r WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL
