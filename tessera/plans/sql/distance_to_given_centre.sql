-- Distance and squared distance to the nearest given centre
WITH used AS (SELECT * FROM bank_records WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL),
b AS (SELECT min(c0) AS mn_c0, max(c0) AS mx_c0, min(c1) AS mn_c1, max(c1) AS mx_c1, min(c2) AS mn_c2, max(c2) AS mx_c2, min(c3) AS mn_c3, max(c3) AS mx_c3, min(c4) AS mn_c4, max(c4) AS mx_c4, min(c5) AS mn_c5, max(c5) AS mx_c5, min(c7) AS mn_c7, max(c7) AS mx_c7, min(c8) AS mn_c8, max(c8) AS mx_c8, min(c9) AS mn_c9, max(c9) AS mx_c9, min(c10) AS mn_c10, max(c10) AS mx_c10, min(c14) AS mn_c14, max(c14) AS mx_c14, min(c15) AS mn_c15, max(c15) AS mx_c15, min(c16) AS mn_c16, max(c16) AS mx_c16, min(c17) AS mn_c17, max(c17) AS mx_c17, min(c18) AS mn_c18, max(c18) AS mx_c18, min(c19) AS mn_c19, max(c19) AS mx_c19 FROM used),
v AS (SELECT row_id, CASE WHEN label_code = '20' THEN 0.0 ELSE 1.0 END AS label, floor(CASE WHEN mx_c0 = mn_c0 THEN 0.5 ELSE (c0 - mn_c0) / (mx_c0 - mn_c0) END * 100.0 + 0.5) / 100.0 AS x0, floor(CASE WHEN mx_c1 = mn_c1 THEN 0.5 ELSE (c1 - mn_c1) / (mx_c1 - mn_c1) END * 100.0 + 0.5) / 100.0 AS x1, floor(CASE WHEN mx_c2 = mn_c2 THEN 0.5 ELSE (c2 - mn_c2) / (mx_c2 - mn_c2) END * 100.0 + 0.5) / 100.0 AS x2, floor(CASE WHEN mx_c3 = mn_c3 THEN 0.5 ELSE (c3 - mn_c3) / (mx_c3 - mn_c3) END * 100.0 + 0.5) / 100.0 AS x3, floor(CASE WHEN mx_c4 = mn_c4 THEN 0.5 ELSE (c4 - mn_c4) / (mx_c4 - mn_c4) END * 100.0 + 0.5) / 100.0 AS x4, floor(CASE WHEN mx_c5 = mn_c5 THEN 0.5 ELSE (c5 - mn_c5) / (mx_c5 - mn_c5) END * 100.0 + 0.5) / 100.0 AS x5, floor(CASE WHEN mx_c7 = mn_c7 THEN 0.5 ELSE (c7 - mn_c7) / (mx_c7 - mn_c7) END * 100.0 + 0.5) / 100.0 AS x6, floor(CASE WHEN mx_c8 = mn_c8 THEN 0.5 ELSE (c8 - mn_c8) / (mx_c8 - mn_c8) END * 100.0 + 0.5) / 100.0 AS x7, floor(CASE WHEN mx_c9 = mn_c9 THEN 0.5 ELSE (c9 - mn_c9) / (mx_c9 - mn_c9) END * 100.0 + 0.5) / 100.0 AS x8, floor(CASE WHEN mx_c10 = mn_c10 THEN 0.5 ELSE (c10 - mn_c10) / (mx_c10 - mn_c10) END * 100.0 + 0.5) / 100.0 AS x9, floor(CASE WHEN mx_c14 = mn_c14 THEN 0.5 ELSE (c14 - mn_c14) / (mx_c14 - mn_c14) END * 100.0 + 0.5) / 100.0 AS x10, floor(CASE WHEN mx_c15 = mn_c15 THEN 0.5 ELSE (c15 - mn_c15) / (mx_c15 - mn_c15) END * 100.0 + 0.5) / 100.0 AS x11, floor(CASE WHEN mx_c16 = mn_c16 THEN 0.5 ELSE (c16 - mn_c16) / (mx_c16 - mn_c16) END * 100.0 + 0.5) / 100.0 AS x12, floor(CASE WHEN mx_c17 = mn_c17 THEN 0.5 ELSE (c17 - mn_c17) / (mx_c17 - mn_c17) END * 100.0 + 0.5) / 100.0 AS x13, floor(CASE WHEN mx_c18 = mn_c18 THEN 0.5 ELSE (c18 - mn_c18) / (mx_c18 - mn_c18) END * 100.0 + 0.5) / 100.0 AS x14, floor(CASE WHEN mx_c19 = mn_c19 THEN 0.5 ELSE (c19 - mn_c19) / (mx_c19 - mn_c19) END * 100.0 + 0.5) / 100.0 AS x15 FROM used CROSS JOIN b),
c AS (SELECT set_name, cluster, max(value) FILTER (WHERE feature_index = 0) AS c0, max(value) FILTER (WHERE feature_index = 1) AS c1, max(value) FILTER (WHERE feature_index = 2) AS c2, max(value) FILTER (WHERE feature_index = 3) AS c3, max(value) FILTER (WHERE feature_index = 4) AS c4, max(value) FILTER (WHERE feature_index = 5) AS c5, max(value) FILTER (WHERE feature_index = 6) AS c6, max(value) FILTER (WHERE feature_index = 7) AS c7, max(value) FILTER (WHERE feature_index = 8) AS c8, max(value) FILTER (WHERE feature_index = 9) AS c9, max(value) FILTER (WHERE feature_index = 10) AS c10, max(value) FILTER (WHERE feature_index = 11) AS c11, max(value) FILTER (WHERE feature_index = 12) AS c12, max(value) FILTER (WHERE feature_index = 13) AS c13, max(value) FILTER (WHERE feature_index = 14) AS c14, max(value) FILTER (WHERE feature_index = 15) AS c15 FROM (SELECT DISTINCT set_name, target, cluster, feature_index, value FROM centre_sets WHERE target = 'bank') GROUP BY set_name, cluster),
d AS (SELECT c.set_name, v.row_id, v.label, c.cluster, (x0 - c0) * (x0 - c0) + (x1 - c1) * (x1 - c1) + (x2 - c2) * (x2 - c2) + (x3 - c3) * (x3 - c3) + (x4 - c4) * (x4 - c4) + (x5 - c5) * (x5 - c5) + (x6 - c6) * (x6 - c6) + (x7 - c7) * (x7 - c7) + (x8 - c8) * (x8 - c8) + (x9 - c9) * (x9 - c9) + (x10 - c10) * (x10 - c10) + (x11 - c11) * (x11 - c11) + (x12 - c12) * (x12 - c12) + (x13 - c13) * (x13 - c13) + (x14 - c14) * (x14 - c14) + (x15 - c15) * (x15 - c15) AS dist2 FROM v CROSS JOIN c),
near AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY set_name, row_id ORDER BY dist2, cluster) AS rn FROM d) WHERE rn = 1)
SELECT set_name, row_id, CAST(cluster AS INTEGER) AS cluster, sqrt(dist2) AS distance, dist2 FROM near
