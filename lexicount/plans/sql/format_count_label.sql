SELECT doc_id, keyword, keyword || '-' || CAST(n AS VARCHAR) AS label FROM counts
