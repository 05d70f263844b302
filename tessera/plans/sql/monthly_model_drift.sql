-- Per model and calendar month of scoring: rows used and skipped, accuracy, class-1 shares
WITH m AS (
  SELECT model_name, date_trunc('month', scored_at) AS month_start,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_rows,
         count(*) FILTER (WHERE label IS NULL OR prediction IS NULL) AS n_skipped,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL AND label = prediction) AS n_correct,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL AND prediction = 1.0) AS n_pred1,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL AND label = 1.0) AS n_label1
  FROM scored_pairs GROUP BY ALL)
SELECT model_name, month_start, n_rows, n_skipped,
       CASE WHEN n_rows > 0 THEN n_correct / n_rows END AS accuracy,
       CASE WHEN n_rows > 0 THEN n_pred1 / n_rows END AS predicted_class1_share,
       CASE WHEN n_rows > 0 THEN n_label1 / n_rows END AS true_class1_share
FROM m
