SELECT doc_id, byte_offset, CAST(token_no AS INTEGER) AS token_no, kw.keyword FROM toks JOIN kw ON contains(toks.tok, kw.keyword)
