-- Values to encode per column after the gate, and distinct inputs.
WITH v AS (
  SELECT 'col1' AS column_name, col1 AS value FROM source_records
  UNION ALL SELECT 'col2', col2 FROM source_records
), g AS (SELECT column_name, value, (value IS NULL OR value IN ('', 'None')) AS gated FROM v)
SELECT column_name, count(*) AS rows_total,
       count(*) FILTER (WHERE gated) AS rows_gated,
       count(*) FILTER (WHERE NOT gated) AS rows_to_encode,
       count(DISTINCT value) FILTER (WHERE NOT gated) AS distinct_inputs
FROM g GROUP BY column_name
