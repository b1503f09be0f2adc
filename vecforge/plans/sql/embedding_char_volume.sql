-- Texts, code points and white-space tokens sent to the encoder per column.
WITH v AS (
  SELECT 'col1' AS column_name, col1 AS value FROM source_records
  UNION ALL SELECT 'col2', col2 FROM source_records
)
SELECT column_name, count(*) AS texts,
       CAST(coalesce(sum(length(value)), 0) AS BIGINT) AS chars,
       CAST(coalesce(sum(len(list_filter(string_split_regex(value, '[ \t\r\n]+'), lambda t: t <> ''))), 0) AS BIGINT) AS tokens
FROM v WHERE value IS NOT NULL AND value NOT IN ('', 'None')
GROUP BY column_name
