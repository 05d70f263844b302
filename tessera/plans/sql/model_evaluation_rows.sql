-- One evaluation row per model: used and skipped rows, distinct records, accuracy, macro recall
WITH base AS (
  SELECT model_name,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_rows,
         count(*) FILTER (WHERE label IS NULL OR prediction IS NULL) AS n_skipped,
         count(DISTINCT row_id) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL) AS n_records,
         count(*) FILTER (WHERE label IS NOT NULL AND prediction IS NOT NULL AND label = prediction) AS n_correct,
         min(scored_at) AS first_scored, max(scored_at) AS last_scored
  FROM scored_pairs GROUP BY model_name),
rec AS (
  SELECT model_name, avg(r) AS macro_recall FROM (
    SELECT model_name, label, count(*) FILTER (WHERE label = prediction) / count(*) AS r
    FROM scored_pairs WHERE label IS NOT NULL AND prediction IS NOT NULL GROUP BY model_name, label) GROUP BY model_name)
SELECT b.model_name, n_rows, n_skipped, n_records,
       CASE WHEN n_rows > 0 THEN n_correct / n_rows END AS accuracy,
       CASE WHEN n_rows > 0 THEN 1 - n_correct / n_rows END AS error_rate,
       macro_recall, first_scored, last_scored
FROM base b LEFT JOIN rec r ON r.model_name = b.model_name
