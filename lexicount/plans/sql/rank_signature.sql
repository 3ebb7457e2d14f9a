SELECT doc_id, string_agg(keyword, ',' ORDER BY n DESC, keyword) AS signature, CAST(count(*) AS INTEGER) AS n_keywords
FROM counts GROUP BY doc_id
