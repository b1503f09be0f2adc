-- Rows with no vector, a valid vector or an invalid one, per vector column.
WITH v AS (
  SELECT 'col1' AS column_name, col1_embedding_vector AS vec FROM stored_vectors
  UNION ALL SELECT 'col2', col2_embedding_vector FROM stored_vectors
), c AS (
  SELECT column_name, vec,
         vec IS NOT NULL AND len(vec) = 768
           AND len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
           AND len(list_filter(vec, lambda x: x <> 0)) > 0 AS valid
  FROM v
)
SELECT column_name, count(*) AS rows,
       count(*) FILTER (WHERE vec IS NULL) AS null_vectors,
       count(*) FILTER (WHERE valid) AS valid_vectors,
       count(*) FILTER (WHERE vec IS NOT NULL AND NOT valid) AS invalid_vectors
FROM c GROUP BY column_name
