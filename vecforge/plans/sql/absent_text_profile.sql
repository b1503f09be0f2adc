-- Count of each kind of value (null, empty, none_token, blank, text) per column.
WITH v AS (
  SELECT 'col1' AS column_name, col1 AS value FROM source_records
  UNION ALL SELECT 'col2', col2 FROM source_records
), k AS (
  SELECT column_name,
         CASE WHEN value IS NULL THEN 'null'
              WHEN value = '' THEN 'empty'
              WHEN value = 'None' THEN 'none_token'
              WHEN regexp_full_match(value, '[ \t\r\n]+') THEN 'blank'
              ELSE 'text' END AS kind
  FROM v
)
SELECT column_name, kind, count(*) AS rows, kind IN ('null', 'empty', 'none_token') AS gated
FROM k GROUP BY column_name, kind
