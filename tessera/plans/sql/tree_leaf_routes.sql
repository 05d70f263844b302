-- Each 30% test record routed through each given tree; a walk stops at a leaf or where the next node is missing
WITH RECURSIVE n AS (SELECT DISTINCT * FROM tree_nodes),
r AS (SELECT row_id, CASE WHEN label_code = '20' THEN 0.0 WHEN label_code = '21' THEN 1.0 ELSE 2.0 END AS label, [c0, c1, c2, c3, c4, c5, c6, c10, c14, c15, c15, c16, c17, c18]::DOUBLE[] AS x FROM bank_records
      WHERE c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL AND c10 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND CAST(('0x' || substr(md5('11:' || CAST(row_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 >= 0.7),
walk(model_name, row_id, label, x, node_id, depth) AS (
  SELECT m.model_name, r.row_id, r.label, r.x, 1::BIGINT, 0 FROM r CROSS JOIN (SELECT DISTINCT model_name FROM n WHERE node_id = 1) m
  UNION ALL
  SELECT w.model_name, w.row_id, w.label, w.x, c.node_id, w.depth + 1
  FROM walk w JOIN n p ON p.model_name = w.model_name AND p.node_id = w.node_id
  JOIN n c ON c.model_name = p.model_name
          AND c.node_id = CASE WHEN w.x[p.feature_index + 1] <= p.threshold THEN p.left_id ELSE p.right_id END
  WHERE p.threshold IS NOT NULL),
last AS (SELECT *, row_number() OVER (PARTITION BY model_name, row_id ORDER BY depth DESC) AS rn FROM walk)
SELECT w.model_name, w.row_id, w.label, w.node_id AS leaf_id, n.prediction
FROM last w JOIN n ON n.model_name = w.model_name AND n.node_id = w.node_id
WHERE w.rn = 1
