-- Stored vectors with NULL where the text is absent (NULL, '' or 'None').
SELECT record_id,
       CASE WHEN col1 IS NULL OR col1 IN ('', 'None') THEN NULL ELSE col1_embedding_vector END AS col1_embedding_vector,
       CASE WHEN col2 IS NULL OR col2 IN ('', 'None') THEN NULL ELSE col2_embedding_vector END AS col2_embedding_vector
FROM stored_vectors
