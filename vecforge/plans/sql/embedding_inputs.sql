-- Every source column plus the cleaned working copies of col1 and col2.
SELECT *,
       coalesce(nullif(col1, ''), ' ') AS col1_embedding,
       coalesce(nullif(col2, ''), ' ') AS col2_embedding
FROM source_records
