-- Model input per row: NULL and '' become one space, other values unchanged.
SELECT record_id, updated_at,
       coalesce(nullif(col1, ''), ' ') AS col1_input,
       coalesce(nullif(col2, ''), ' ') AS col2_input
FROM source_records
