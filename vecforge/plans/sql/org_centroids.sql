-- Mean col1 embedding per organisation over current records; the default encoder in SQL: lower-case, split on runs of space/tab/CR/LF,
-- (DuckDB's lower() maps İ by the simple mapping; the full default mapping
-- gives i and a combining dot, hence the replace), signed MD5 feature hashing into 768 positions, L2-normalised.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY updated_at DESC) AS rn FROM source_records
  ) WHERE rn = 1
),
keyed AS (
  SELECT record_id, upper(trim(org_key, ' ')) AS org, col1 FROM cur
  WHERE org_key IS NOT NULL AND upper(trim(org_key, ' ')) <> '' AND NOT (col1 IS NULL OR col1 IN ('', 'None'))
),
enc_in AS (SELECT record_id AS k, 'col1' AS c, coalesce(nullif(col1, ''), ' ') AS t FROM keyed),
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
),
elems AS (
  SELECT kd.org, e.pos, CAST(e.val AS DOUBLE) AS val
  FROM keyed kd
  JOIN (SELECT k, unnest(range(768)) AS pos, unnest(vec) AS val FROM enc) e ON e.k = kd.record_id
),
means AS (SELECT org, pos, avg(val) AS m FROM elems GROUP BY org, pos)
SELECT m.org AS org_key, n.records, list(CAST(m.m AS FLOAT) ORDER BY m.pos) AS centroid
FROM means m JOIN (SELECT org, count(*) AS records FROM keyed GROUP BY org) n ON n.org = m.org
GROUP BY m.org, n.records
