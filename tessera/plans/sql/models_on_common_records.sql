-- every two models on the records both have scored, by each model's latest scoring
WITH l AS (SELECT model_name, row_id, prediction = label AS ok FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY model_name, row_id ORDER BY scored_at DESC, pair_id DESC) = 1),
c AS (SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_common, count(*) FILTER (a.ok AND b.ok) AS both_right,
             count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (NOT a.ok AND b.ok) AS only_b_right,
             count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
      FROM l a JOIN l b ON a.row_id = b.row_id AND a.model_name < b.model_name GROUP BY ALL)
SELECT *, (both_right + only_a_right) / n_common AS accuracy_a, (both_right + only_b_right) / n_common AS accuracy_b,
       (only_a_right - only_b_right) / sqrt(nullif(only_a_right + only_b_right, 0)) AS z
FROM c
