-- Counts by true and predicted class of each model, zero cells included
WITH used AS (SELECT * FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL), classes AS (SELECT DISTINCT model_name, label AS class FROM used UNION SELECT DISTINCT model_name, prediction FROM used),
cells AS (SELECT model_name, label, prediction, count(*) AS n FROM used GROUP BY ALL)
SELECT a.model_name, a.class AS label, b.class AS prediction, coalesce(c.n, 0) AS n
FROM classes a JOIN classes b ON a.model_name = b.model_name
LEFT JOIN cells c ON c.model_name = a.model_name AND c.label = a.class AND c.prediction = b.class
