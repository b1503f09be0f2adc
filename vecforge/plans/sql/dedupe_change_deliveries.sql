-- First delivery of each change and the number of deliveries.
SELECT * EXCLUDE (rn, n), CAST(n AS INTEGER) AS deliveries FROM (
  SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY arrived_at) AS rn,
         count(*) OVER (PARTITION BY change_id) AS n
  FROM source_changes
) WHERE rn = 1
