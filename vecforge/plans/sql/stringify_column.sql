-- col1 and amount as text, NULL written as the token 'None'.
SELECT record_id, updated_at,
       coalesce(col1, 'None') AS col1_text,
       coalesce(CAST(amount AS VARCHAR), 'None') AS amount_text
FROM source_records
