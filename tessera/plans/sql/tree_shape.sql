-- Depth, node count and leaf count over the nodes reachable from node 1
WITH RECURSIVE n AS (SELECT DISTINCT * FROM tree_nodes),
reach(model_name, node_id, depth) AS (
  SELECT model_name, node_id, 0 FROM n WHERE node_id = 1
  UNION
  SELECT c.model_name, c.node_id, r.depth + 1
  FROM reach r JOIN n p ON p.model_name = r.model_name AND p.node_id = r.node_id
  JOIN n c ON c.model_name = r.model_name AND (c.node_id = p.left_id OR c.node_id = p.right_id)),
least AS (SELECT model_name, node_id, min(depth) AS depth FROM reach GROUP BY ALL)
SELECT l.model_name, CAST(max(l.depth) AS INTEGER) AS depth, CAST(count(*) AS INTEGER) AS n_nodes,
       CAST(count(*) FILTER (WHERE n.threshold IS NULL) AS INTEGER) AS n_leaves
FROM least l JOIN n ON n.model_name = l.model_name AND n.node_id = l.node_id GROUP BY l.model_name
