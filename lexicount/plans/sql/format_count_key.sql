SELECT doc_id, keyword, doc_id || '/' || keyword AS count_key FROM counts
