-- One row per non-NULL list item, with its position in the original list.
SELECT batch_id, emitted_at, CAST(pos - 1 AS INTEGER) AS item_index,
       records[pos].record_id AS record_id, records[pos].col1 AS col1, records[pos].col2 AS col2
FROM (SELECT batch_id, emitted_at, records, unnest(range(1, len(records) + 1)) AS pos
      FROM record_batches WHERE records IS NOT NULL AND len(records) > 0)
WHERE records[pos] IS NOT NULL
