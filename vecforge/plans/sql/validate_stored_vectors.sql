-- Stored vectors a 768-element column would refuse, or all-zero ones.
WITH v AS (
  SELECT record_id, 'col1' AS column_name, col1_embedding_vector AS vec FROM stored_vectors
  UNION ALL SELECT record_id, 'col2', col2_embedding_vector FROM stored_vectors
)
SELECT record_id, column_name,
       CASE WHEN len(vec) <> 768 THEN 'wrong_dimension'
            WHEN len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0 THEN 'non_finite'
            ELSE 'zero_vector' END AS problem,
       CAST(len(vec) AS INTEGER) AS length
FROM v
WHERE vec IS NOT NULL AND (len(vec) <> 768
   OR len(list_filter(vec, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0
   OR len(list_filter(vec, lambda x: x <> 0)) = 0)
