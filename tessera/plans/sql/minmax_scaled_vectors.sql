-- k-means columns of complete records scaled to [0, 1] with whole-table bounds
WITH used AS (SELECT * FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL),
b AS (SELECT min(c0) AS mn_c0, max(c0) AS mx_c0, min(c1) AS mn_c1, max(c1) AS mx_c1, min(c2) AS mn_c2, max(c2) AS mx_c2, min(c3) AS mn_c3, max(c3) AS mx_c3, min(c4) AS mn_c4, max(c4) AS mx_c4, min(c5) AS mn_c5, max(c5) AS mx_c5, min(c7) AS mn_c7, max(c7) AS mx_c7, min(c8) AS mn_c8, max(c8) AS mx_c8, min(c9) AS mn_c9, max(c9) AS mx_c9, min(c10) AS mn_c10, max(c10) AS mx_c10, min(c14) AS mn_c14, max(c14) AS mx_c14, min(c15) AS mn_c15, max(c15) AS mx_c15, min(c16) AS mn_c16, max(c16) AS mx_c16, min(c17) AS mn_c17, max(c17) AS mx_c17, min(c18) AS mn_c18, max(c18) AS mx_c18, min(c19) AS mn_c19, max(c19) AS mx_c19 FROM used)
SELECT row_id, CASE WHEN label_code = '20' THEN 0.0 ELSE 1.0 END AS label, [CASE WHEN mx_c0 = mn_c0 THEN 0.5 ELSE (c0 - mn_c0) / (mx_c0 - mn_c0) END, CASE WHEN mx_c1 = mn_c1 THEN 0.5 ELSE (c1 - mn_c1) / (mx_c1 - mn_c1) END, CASE WHEN mx_c2 = mn_c2 THEN 0.5 ELSE (c2 - mn_c2) / (mx_c2 - mn_c2) END, CASE WHEN mx_c3 = mn_c3 THEN 0.5 ELSE (c3 - mn_c3) / (mx_c3 - mn_c3) END, CASE WHEN mx_c4 = mn_c4 THEN 0.5 ELSE (c4 - mn_c4) / (mx_c4 - mn_c4) END, CASE WHEN mx_c5 = mn_c5 THEN 0.5 ELSE (c5 - mn_c5) / (mx_c5 - mn_c5) END, CASE WHEN mx_c7 = mn_c7 THEN 0.5 ELSE (c7 - mn_c7) / (mx_c7 - mn_c7) END, CASE WHEN mx_c8 = mn_c8 THEN 0.5 ELSE (c8 - mn_c8) / (mx_c8 - mn_c8) END, CASE WHEN mx_c9 = mn_c9 THEN 0.5 ELSE (c9 - mn_c9) / (mx_c9 - mn_c9) END, CASE WHEN mx_c10 = mn_c10 THEN 0.5 ELSE (c10 - mn_c10) / (mx_c10 - mn_c10) END, CASE WHEN mx_c14 = mn_c14 THEN 0.5 ELSE (c14 - mn_c14) / (mx_c14 - mn_c14) END, CASE WHEN mx_c15 = mn_c15 THEN 0.5 ELSE (c15 - mn_c15) / (mx_c15 - mn_c15) END, CASE WHEN mx_c16 = mn_c16 THEN 0.5 ELSE (c16 - mn_c16) / (mx_c16 - mn_c16) END, CASE WHEN mx_c17 = mn_c17 THEN 0.5 ELSE (c17 - mn_c17) / (mx_c17 - mn_c17) END, CASE WHEN mx_c18 = mn_c18 THEN 0.5 ELSE (c18 - mn_c18) / (mx_c18 - mn_c18) END, CASE WHEN mx_c19 = mn_c19 THEN 0.5 ELSE (c19 - mn_c19) / (mx_c19 - mn_c19) END]::DOUBLE[] AS scaled
FROM used CROSS JOIN b
