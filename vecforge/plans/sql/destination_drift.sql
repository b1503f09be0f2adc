-- new / removed / changed / same per record of the current source or the destination.
WITH cur AS (
  SELECT record_id, col1, col2 FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) AS rn FROM source_records
  ) WHERE rn = 1
)
SELECT coalesce(c.record_id, s.record_id) AS record_id,
       CASE WHEN s.record_id IS NULL THEN 'new'
            WHEN c.record_id IS NULL THEN 'removed'
            WHEN c.col1 IS NOT DISTINCT FROM s.col1 AND c.col2 IS NOT DISTINCT FROM s.col2 THEN 'same'
            ELSE 'changed' END AS state
FROM cur c FULL OUTER JOIN stored_vectors s ON c.record_id = s.record_id
