-- Share of used logged predictions equal to the label, per model
WITH used AS (SELECT * FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL)
SELECT model_name, count(*) AS n_rows, count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy
FROM used GROUP BY model_name
