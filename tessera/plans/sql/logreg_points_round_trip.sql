-- Logistic preset labelled points (what the exported folder must hold)
SELECT row_id, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label, [c0, c1, c2, c3, c4, c5, c8, c9, c10, c14, c15, c16, c17, c18, c19]::DOUBLE[] AS features
FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL
