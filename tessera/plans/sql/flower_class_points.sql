-- Species class (rank of the trimmed name among the used rows' names) and measurement vector of each complete sample
WITH used AS (
  SELECT sample_id, regexp_replace(species, '^\s+|\s+$', '', 'g') AS species,
         [sepal_length, sepal_width, petal_length, petal_width]::DOUBLE[] AS features
  FROM flower_samples
  WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
    AND petal_width IS NOT NULL AND species IS NOT NULL),
named AS (SELECT * FROM used WHERE length(species) > 0),
ranks AS (SELECT species, CAST(row_number() OVER (ORDER BY species COLLATE "C") - 1 AS DOUBLE) AS label
          FROM (SELECT DISTINCT species FROM named))
SELECT n.sample_id, n.species, r.label, n.features FROM named n JOIN ranks r USING (species)
