-- Per record_id the row with the greatest updated_at (ties are exact copies).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) AS rn FROM source_records
) WHERE rn = 1
