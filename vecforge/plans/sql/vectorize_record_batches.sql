-- Record batches flattened, refused by col2 or duplicate record_id, and embedded by the default encoder in SQL: lower-case, split on runs of space/tab/CR/LF,
-- (DuckDB's lower() maps İ by the simple mapping; the full default mapping
-- gives i and a combining dot, hence the replace), signed MD5 feature hashing into 768 positions, L2-normalised.
WITH items AS (
  SELECT batch_id, emitted_at, pos - 1 AS item_index, records[pos] AS r
  FROM (SELECT batch_id, emitted_at, records, unnest(range(1, len(records) + 1)) AS pos
        FROM record_batches WHERE records IS NOT NULL AND len(records) > 0)
  WHERE records[pos] IS NOT NULL
),
passing AS (
  SELECT batch_id, emitted_at, item_index, r.record_id AS record_id, r.col1 AS col1, r.col2 AS col2
  FROM items WHERE r.col2 IS NOT NULL AND length(r.col2) <= 64
),
ranked AS (
  SELECT *, CASE WHEN record_id IS NULL THEN 1
                 ELSE row_number() OVER (PARTITION BY record_id ORDER BY emitted_at, batch_id, item_index) END AS rn
  FROM passing
),
loaded AS (SELECT row_number() OVER () AS k, record_id, col1, col2 FROM ranked WHERE rn = 1),
enc_in AS (
  SELECT k, 'col1' AS c, coalesce(nullif(col1, ''), ' ') AS t FROM loaded
  WHERE NOT (col1 IS NULL OR col1 IN ('', 'None'))
  UNION ALL SELECT k, 'col2', coalesce(nullif(col2, ''), ' ') FROM loaded
  WHERE NOT (col2 IS NULL OR col2 IN ('', 'None'))
),
enc_tok AS (SELECT k, c, unnest(string_split_regex(lower(replace(t, 'İ', 'i̇')), '[ \t\r\n]+')) AS tok FROM enc_in),
enc_h AS (SELECT k, c, CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) AS h FROM enc_tok WHERE tok <> ''),
enc_cnt AS (SELECT k, c, CAST(h % 768 AS INTEGER) AS pos,
                   CAST(sum(CASE WHEN h < 2147483648 THEN 1 ELSE -1 END) AS DOUBLE) AS v
            FROM enc_h GROUP BY k, c, pos),
enc_norm AS (SELECT k, c, sqrt(sum(v * v)) AS norm FROM enc_cnt GROUP BY k, c),
enc_grid AS (SELECT i.k, i.c, p.pos FROM enc_in i CROSS JOIN (SELECT unnest(range(768)) AS pos) p),
enc AS (
  SELECT g.k, g.c,
         list(CAST(CASE WHEN n.norm > 0 THEN coalesce(e.v, 0) / n.norm ELSE 0 END AS FLOAT) ORDER BY g.pos) AS vec
  FROM enc_grid g
  LEFT JOIN enc_cnt e ON e.k = g.k AND e.c = g.c AND e.pos = g.pos
  LEFT JOIN enc_norm n ON n.k = g.k AND n.c = g.c
  GROUP BY g.k, g.c
)
SELECT l.record_id, l.col1, l.col2, e1.vec AS col1_embedding_vector, e2.vec AS col2_embedding_vector
FROM loaded l
LEFT JOIN enc e1 ON e1.k = l.k AND e1.c = 'col1'
LEFT JOIN enc e2 ON e2.k = l.k AND e2.c = 'col2'
