SELECT doc_id, byte_offset, line AS text FROM lines
