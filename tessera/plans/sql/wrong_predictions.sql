-- Logged predictions that differ from a known label
SELECT pair_id, model_name, row_id, label, prediction FROM scored_pairs
WHERE label IS NOT NULL AND prediction IS NOT NULL AND label <> prediction
