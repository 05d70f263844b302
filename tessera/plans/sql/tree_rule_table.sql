-- Every reachable split and leaf, splits named by their source column
WITH RECURSIVE n AS (SELECT DISTINCT * FROM tree_nodes),
reach(model_name, node_id, depth) AS (
  SELECT model_name, node_id, 0 FROM n WHERE node_id = 1
  UNION
  SELECT c.model_name, c.node_id, r.depth + 1
  FROM reach r JOIN n p ON p.model_name = r.model_name AND p.node_id = r.node_id
  JOIN n c ON c.model_name = r.model_name AND (c.node_id = p.left_id OR c.node_id = p.right_id)),
least AS (SELECT model_name, node_id, min(depth) AS depth FROM reach GROUP BY ALL)
SELECT l.model_name, l.node_id, CAST(l.depth AS INTEGER) AS depth, n.threshold IS NULL AS is_leaf,
       CASE WHEN n.threshold IS NOT NULL THEN ['c0', 'c1', 'c2', 'c3', 'c4', 'c5', 'c6', 'c10', 'c14', 'c15', 'c15', 'c16', 'c17', 'c18'][n.feature_index + 1] END AS source_column,
       CASE WHEN n.threshold IS NOT NULL THEN ['c0', 'c1', 'c2', 'c3', 'c4', 'c5', 'c6', 'c10', 'c14', 'c15', 'c15', 'c16', 'c17', 'c18'][n.feature_index + 1] || ' <= ' || CAST(n.threshold AS VARCHAR) END AS rule,
       n.threshold, n.left_id, n.right_id, n.prediction
FROM least l JOIN n ON n.model_name = l.model_name AND n.node_id = l.node_id
