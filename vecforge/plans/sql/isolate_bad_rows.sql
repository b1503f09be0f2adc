-- Each source row's outcome under the profile_vectors rules.
WITH pre AS (
  SELECT *, CASE WHEN length(org_key) > 32 THEN 'too_long:org_key'
                 WHEN col2 IS NULL THEN 'not_null:col2'
                 WHEN length(col2) > 64 THEN 'too_long:col2' END AS pre_reason
  FROM source_records
), ranked AS (
  SELECT *, CASE WHEN pre_reason IS NULL
                 THEN row_number() OVER (PARTITION BY record_id, pre_reason IS NULL ORDER BY ingested_at, updated_at) END AS rn
  FROM pre
)
SELECT record_id, ingested_at, updated_at,
       CASE WHEN pre_reason IS NULL AND rn = 1 THEN 'loaded' ELSE 'rejected' END AS status,
       coalesce(pre_reason, CASE WHEN rn > 1 THEN 'duplicate_key:record_id' END) AS reason
FROM ranked
