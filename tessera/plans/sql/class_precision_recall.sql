-- Precision and recall of each class of each model
WITH used AS (SELECT * FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL), classes AS (SELECT DISTINCT model_name, label AS class FROM used UNION SELECT DISTINCT model_name, prediction FROM used),
t AS (SELECT c.model_name, c.class,
             (SELECT count(*) FROM used u WHERE u.model_name = c.model_name AND u.label = c.class AND u.prediction = c.class) AS tp,
             (SELECT count(*) FROM used u WHERE u.model_name = c.model_name AND u.label = c.class) AS n_label,
             (SELECT count(*) FROM used u WHERE u.model_name = c.model_name AND u.prediction = c.class) AS n_predicted
      FROM classes c)
SELECT model_name, class, tp, n_label, n_predicted,
       CASE WHEN n_predicted > 0 THEN tp / n_predicted END AS precision,
       CASE WHEN n_label > 0 THEN tp / n_label END AS recall
FROM t
