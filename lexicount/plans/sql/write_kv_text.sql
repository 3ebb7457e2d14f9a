SELECT doc_id || '/' || keyword || chr(9) || CAST(n AS VARCHAR) AS line FROM counts
