-- Training objective of each given linear model on its preset's training split
WITH rs AS (SELECT *, CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u, CASE WHEN label_code = '21' THEN 1.0 ELSE -1.0 END AS s
            FROM bank_records WHERE label_code IN ('20', '21')),
svm AS (SELECT (w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c6 + w7 * c7 + w8 * c8 + w9 * c9 + w10 * c10 + w11 * c11 + w12 * c12 + w13 * c13 + w14 * c14 + w15 * c15 + w16 * c16 + w17 * c17 + w18 * c18 + w19 * c19) * s AS sm FROM rs CROSS JOIN (SELECT max(weight) FILTER (WHERE feature_index = 0) AS w0, max(weight) FILTER (WHERE feature_index = 1) AS w1, max(weight) FILTER (WHERE feature_index = 2) AS w2, max(weight) FILTER (WHERE feature_index = 3) AS w3, max(weight) FILTER (WHERE feature_index = 4) AS w4, max(weight) FILTER (WHERE feature_index = 5) AS w5, max(weight) FILTER (WHERE feature_index = 6) AS w6, max(weight) FILTER (WHERE feature_index = 7) AS w7, max(weight) FILTER (WHERE feature_index = 8) AS w8, max(weight) FILTER (WHERE feature_index = 9) AS w9, max(weight) FILTER (WHERE feature_index = 10) AS w10, max(weight) FILTER (WHERE feature_index = 11) AS w11, max(weight) FILTER (WHERE feature_index = 12) AS w12, max(weight) FILTER (WHERE feature_index = 13) AS w13, max(weight) FILTER (WHERE feature_index = 14) AS w14, max(weight) FILTER (WHERE feature_index = 15) AS w15, max(weight) FILTER (WHERE feature_index = 16) AS w16, max(weight) FILTER (WHERE feature_index = 17) AS w17, max(weight) FILTER (WHERE feature_index = 18) AS w18, max(weight) FILTER (WHERE feature_index = 19) AS w19 FROM linear_weights WHERE model_name = 'svm-main') w WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c11 IS NOT NULL AND c12 IS NOT NULL AND c13 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL AND u < 0.5),
svm_w AS (SELECT sum(weight * weight) AS ww FROM (SELECT DISTINCT model_name, feature_index, weight FROM linear_weights) WHERE model_name = 'svm-main'),
lm AS (SELECT (w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19) * s AS sm FROM rs CROSS JOIN (SELECT max(weight) FILTER (WHERE feature_index = 0) AS w0, max(weight) FILTER (WHERE feature_index = 1) AS w1, max(weight) FILTER (WHERE feature_index = 2) AS w2, max(weight) FILTER (WHERE feature_index = 3) AS w3, max(weight) FILTER (WHERE feature_index = 4) AS w4, max(weight) FILTER (WHERE feature_index = 5) AS w5, max(weight) FILTER (WHERE feature_index = 6) AS w6, max(weight) FILTER (WHERE feature_index = 7) AS w7, max(weight) FILTER (WHERE feature_index = 8) AS w8, max(weight) FILTER (WHERE feature_index = 9) AS w9, max(weight) FILTER (WHERE feature_index = 10) AS w10, max(weight) FILTER (WHERE feature_index = 11) AS w11, max(weight) FILTER (WHERE feature_index = 12) AS w12, max(weight) FILTER (WHERE feature_index = 13) AS w13, max(weight) FILTER (WHERE feature_index = 14) AS w14 FROM linear_weights WHERE model_name = 'logreg-main') w WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL AND u < 0.6),
la AS (SELECT (w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19) * s AS sm FROM rs CROSS JOIN (SELECT max(weight) FILTER (WHERE feature_index = 0) AS w0, max(weight) FILTER (WHERE feature_index = 1) AS w1, max(weight) FILTER (WHERE feature_index = 2) AS w2, max(weight) FILTER (WHERE feature_index = 3) AS w3, max(weight) FILTER (WHERE feature_index = 4) AS w4, max(weight) FILTER (WHERE feature_index = 5) AS w5, max(weight) FILTER (WHERE feature_index = 6) AS w6, max(weight) FILTER (WHERE feature_index = 7) AS w7, max(weight) FILTER (WHERE feature_index = 8) AS w8, max(weight) FILTER (WHERE feature_index = 9) AS w9, max(weight) FILTER (WHERE feature_index = 10) AS w10, max(weight) FILTER (WHERE feature_index = 11) AS w11, max(weight) FILTER (WHERE feature_index = 12) AS w12, max(weight) FILTER (WHERE feature_index = 13) AS w13, max(weight) FILTER (WHERE feature_index = 14) AS w14 FROM linear_weights WHERE model_name = 'logreg-alt') w WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL AND u < 0.6)
SELECT 'svm-main' AS model_name, 'svm' AS kind, count(*) AS n_rows, avg(greatest(0.0, 1.0 - sm)) + 0.5 * any_value(ww) AS objective FROM svm CROSS JOIN svm_w
UNION ALL SELECT 'logreg-main', 'logreg', count(*), avg(ln(1 + exp(-abs(sm))) + greatest(-sm, 0.0)) FROM lm
UNION ALL SELECT 'logreg-alt', 'logreg', count(*), avg(ln(1 + exp(-abs(sm))) + greatest(-sm, 0.0)) FROM la
