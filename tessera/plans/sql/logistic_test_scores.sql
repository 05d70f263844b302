-- 40% test rows scored with each given logistic model
WITH r AS (SELECT *, CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS u FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL)
SELECT 'logreg-main' AS model_name, row_id, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label, w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19 AS margin,
       1.0 / (1.0 + exp(-(w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19))) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-(w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19))) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM r CROSS JOIN (SELECT max(weight) FILTER (WHERE feature_index = 0) AS w0, max(weight) FILTER (WHERE feature_index = 1) AS w1, max(weight) FILTER (WHERE feature_index = 2) AS w2, max(weight) FILTER (WHERE feature_index = 3) AS w3, max(weight) FILTER (WHERE feature_index = 4) AS w4, max(weight) FILTER (WHERE feature_index = 5) AS w5, max(weight) FILTER (WHERE feature_index = 6) AS w6, max(weight) FILTER (WHERE feature_index = 7) AS w7, max(weight) FILTER (WHERE feature_index = 8) AS w8, max(weight) FILTER (WHERE feature_index = 9) AS w9, max(weight) FILTER (WHERE feature_index = 10) AS w10, max(weight) FILTER (WHERE feature_index = 11) AS w11, max(weight) FILTER (WHERE feature_index = 12) AS w12, max(weight) FILTER (WHERE feature_index = 13) AS w13, max(weight) FILTER (WHERE feature_index = 14) AS w14 FROM linear_weights WHERE model_name = 'logreg-main') w WHERE u >= 0.6
UNION ALL
SELECT 'logreg-alt' AS model_name, row_id, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label, w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19 AS margin,
       1.0 / (1.0 + exp(-(w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19))) AS probability,
       CASE WHEN 1.0 / (1.0 + exp(-(w0 * c0 + w1 * c1 + w2 * c2 + w3 * c3 + w4 * c4 + w5 * c5 + w6 * c8 + w7 * c9 + w8 * c10 + w9 * c14 + w10 * c15 + w11 * c16 + w12 * c17 + w13 * c18 + w14 * c19))) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM r CROSS JOIN (SELECT max(weight) FILTER (WHERE feature_index = 0) AS w0, max(weight) FILTER (WHERE feature_index = 1) AS w1, max(weight) FILTER (WHERE feature_index = 2) AS w2, max(weight) FILTER (WHERE feature_index = 3) AS w3, max(weight) FILTER (WHERE feature_index = 4) AS w4, max(weight) FILTER (WHERE feature_index = 5) AS w5, max(weight) FILTER (WHERE feature_index = 6) AS w6, max(weight) FILTER (WHERE feature_index = 7) AS w7, max(weight) FILTER (WHERE feature_index = 8) AS w8, max(weight) FILTER (WHERE feature_index = 9) AS w9, max(weight) FILTER (WHERE feature_index = 10) AS w10, max(weight) FILTER (WHERE feature_index = 11) AS w11, max(weight) FILTER (WHERE feature_index = 12) AS w12, max(weight) FILTER (WHERE feature_index = 13) AS w13, max(weight) FILTER (WHERE feature_index = 14) AS w14 FROM linear_weights WHERE model_name = 'logreg-alt') w WHERE u >= 0.6
