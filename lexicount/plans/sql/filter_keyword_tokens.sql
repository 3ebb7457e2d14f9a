SELECT doc_id, byte_offset, CAST(token_no AS INTEGER) AS token_no, tok AS token FROM toks t
WHERE EXISTS (SELECT 1 FROM kw WHERE contains(t.tok, kw.keyword))
