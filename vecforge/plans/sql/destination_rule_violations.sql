-- Every profile_vectors rule each source row breaks.
WITH b AS (
  SELECT *, list_filter([CASE WHEN length(org_key) > 32 THEN 'too_long:org_key' END,
                         CASE WHEN col2 IS NULL THEN 'not_null:col2' END,
                         CASE WHEN length(col2) > 64 THEN 'too_long:col2' END], lambda x: x IS NOT NULL) AS broken
  FROM source_records
), r AS (
  SELECT *, CASE WHEN len(broken) = 0
                 THEN row_number() OVER (PARTITION BY record_id, len(broken) = 0 ORDER BY ingested_at, updated_at) END AS rn
  FROM b
)
SELECT record_id, ingested_at, updated_at, rule FROM (
  SELECT record_id, ingested_at, updated_at,
         unnest(CASE WHEN rn > 1 THEN ['duplicate_key:record_id'] ELSE broken END) AS rule
  FROM r
)
