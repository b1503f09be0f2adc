-- The destination after appending every source row.
SELECT * FROM source_records
