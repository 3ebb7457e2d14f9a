SELECT doc_id, keyword, n FROM counts
