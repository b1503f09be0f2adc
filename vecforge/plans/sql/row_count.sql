-- Number of stored source rows, copies included.
SELECT count(*) AS n FROM source_records
