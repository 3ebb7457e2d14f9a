-- Usable keywords of list 1001, in position order: lower-cased (with 'İ' mapped as Java
-- does), not null, not empty, no Unicode white space, first use of each lower-cased form.
kl AS (
  SELECT list_id, position, keyword, lower(replace(keyword, 'İ', 'i' || chr(775))) AS norm
  FROM keyword_lists
),
checked AS (
  SELECT list_id, position, keyword, norm,
    CASE
      WHEN keyword IS NULL THEN 'null'
      WHEN keyword = '' THEN 'empty'
      WHEN regexp_matches(keyword, '[\s\x{0b}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]') THEN 'whitespace'
      WHEN row_number() OVER (PARTITION BY list_id, norm ORDER BY position) > 1 THEN 'duplicate'
      ELSE 'ok'
    END AS status
  FROM kl
),
kw AS (
  SELECT norm AS keyword, row_number() OVER (ORDER BY position) AS idx
  FROM checked WHERE list_id = 1001 AND status = 'ok'
),
lines AS (
  SELECT file_path AS doc_id, byte_offset, any_value(line) AS line,
         lower(replace(any_value(line), 'İ', 'i' || chr(775))) AS low
  FROM page_lines
  WHERE NOT (regexp_extract(file_path, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\'
             OR regexp_extract(file_path, '([^/]*)$', 1) LIKE '.%')
  GROUP BY file_path, byte_offset
),
toks AS (
  SELECT doc_id, byte_offset, unnest(l) AS tok, generate_subscripts(l, 1) AS token_no
  FROM (SELECT doc_id, byte_offset, regexp_extract_all(low, '[^ \t\n\r\f]+') AS l FROM lines) x
),
plain AS (
  SELECT doc_id, keyword, CAST(sum((length(low) - length(replace(low, keyword, ''))) // length(keyword)) AS BIGINT) AS n
  FROM lines, kw WHERE low IS NOT NULL GROUP BY doc_id, keyword
),
hit_toks AS (
  SELECT doc_id, byte_offset, tok FROM (
    SELECT doc_id, byte_offset, unnest(regexp_extract_all(low, '[^ \t\n\r\f]+')) AS tok FROM lines
  ) t
  WHERE EXISTS (SELECT 1 FROM kw WHERE contains(t.tok, kw.keyword))
),
steps AS (
  -- Consuming loop: either delete the leftmost match of keyword idx, or move to the next keyword.
  WITH RECURSIVE r(doc_id, byte_offset, tok, idx, rem, n) AS (
    SELECT doc_id, byte_offset, tok, 1::BIGINT, tok, 0::BIGINT FROM hit_toks
    UNION ALL
    SELECT r.doc_id, r.byte_offset, r.tok,
      CASE WHEN strpos(r.rem, k.keyword) > 0 THEN r.idx ELSE r.idx + 1 END,
      CASE WHEN strpos(r.rem, k.keyword) > 0
           THEN substr(r.rem, 1, strpos(r.rem, k.keyword) - 1) || substr(r.rem, strpos(r.rem, k.keyword) + length(k.keyword))
           ELSE r.rem END,
      CASE WHEN strpos(r.rem, k.keyword) > 0 THEN r.n + 1 ELSE 0 END
    FROM r JOIN kw k ON k.idx = r.idx
  )
  SELECT r.doc_id, k.keyword, r.n FROM r JOIN kw k ON k.idx = r.idx WHERE strpos(r.rem, k.keyword) = 0
),
counts AS (
  SELECT doc_id, keyword, CAST(sum(n) AS BIGINT) AS n FROM steps GROUP BY doc_id, keyword HAVING sum(n) > 0
)
