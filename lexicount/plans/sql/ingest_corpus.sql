SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY byte_offset) AS line_no, line FROM lines
