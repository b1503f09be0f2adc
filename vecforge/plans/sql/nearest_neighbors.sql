-- Exact top five neighbours by cosine among valid stored col1 vectors
-- (768 finite elements, not all zero); ties go to the lower record_id.
WITH valid AS (
  SELECT record_id, CAST(col1_embedding_vector AS DOUBLE[]) AS v
  FROM stored_vectors
  WHERE col1_embedding_vector IS NOT NULL
    AND len(col1_embedding_vector) = 768
    AND len(list_filter(col1_embedding_vector, lambda x: x IS NULL OR isnan(x) OR isinf(x))) = 0
    AND len(list_filter(col1_embedding_vector, lambda x: x <> 0)) > 0
),
scored AS (
  SELECT a.record_id, b.record_id AS neighbor_id, list_cosine_similarity(a.v, b.v) AS cosine
  FROM valid a JOIN valid b ON a.record_id <> b.record_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY cosine DESC, neighbor_id) AS rank FROM scored
)
SELECT record_id, CAST(rank AS INTEGER) AS rank, neighbor_id, cosine FROM ranked WHERE rank <= 5
