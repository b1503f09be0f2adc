-- Page 3 at 100 rows per page, in record_id, ingested_at, updated_at order.
SELECT * FROM source_records ORDER BY record_id, ingested_at, updated_at LIMIT 100 OFFSET 300
