SELECT doc_id, first(keyword ORDER BY n DESC, keyword) AS keyword, max(n) AS n FROM counts GROUP BY doc_id
