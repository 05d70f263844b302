-- Micro-averaged precision: sum of true positives over sum of predicted positives
WITH used AS (SELECT * FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT model_name, count(*) FILTER (WHERE label = prediction) / count(*) AS precision
FROM used GROUP BY model_name
