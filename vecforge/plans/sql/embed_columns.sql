-- col1 and col2 working copies embedded by the default encoder in SQL: lower-case, split on runs of space/tab/CR/LF,
-- (DuckDB's lower() maps İ by the simple mapping; the full default mapping
-- gives i and a combining dot, hence the replace), signed MD5 feature hashing into 768 positions, L2-normalised.
WITH numbered AS (SELECT row_number() OVER () AS k, * FROM source_records),
enc_in AS (
  SELECT k, 'col1' AS c, coalesce(nullif(col1, ''), ' ') AS t FROM numbered
  UNION ALL SELECT k, 'col2', coalesce(nullif(col2, ''), ' ') FROM numbered),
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
SELECT n.record_id, n.updated_at, e1.vec AS col1_embedding, e2.vec AS col2_embedding
FROM numbered n
JOIN enc e1 ON e1.k = n.k AND e1.c = 'col1'
JOIN enc e2 ON e2.k = n.k AND e2.c = 'col2'
