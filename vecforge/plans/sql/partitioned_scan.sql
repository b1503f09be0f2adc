-- Every stored source row once, all columns unchanged.
SELECT * FROM source_records
