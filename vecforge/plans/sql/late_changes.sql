-- Changes that arrived after a later-made change to the same record had arrived.
WITH d AS (
  SELECT change_id, any_value(record_id) AS record_id, any_value(changed_at) AS changed_at, min(arrived_at) AS arrived_at
  FROM source_changes GROUP BY change_id
), pairs AS (
  SELECT a.change_id, a.record_id, a.changed_at, a.arrived_at, b.change_id AS newer_id, b.changed_at AS newer_at
  FROM d a JOIN d b ON a.record_id = b.record_id AND b.arrived_at < a.arrived_at AND b.changed_at > a.changed_at
)
SELECT change_id, record_id, changed_at, arrived_at,
       arg_max(newer_id, (newer_at, newer_id)) AS newer_change_id
FROM pairs GROUP BY change_id, record_id, changed_at, arrived_at
