SELECT doc_id, byte_offset, CAST(token_no AS INTEGER) AS token_no, tok AS token FROM (
  SELECT doc_id, byte_offset, unnest(l) AS tok, generate_subscripts(l, 1) AS token_no
  FROM (SELECT doc_id, byte_offset, regexp_extract_all(line, '[^ \t\n\r\f]+') AS l FROM lines) x
) t
