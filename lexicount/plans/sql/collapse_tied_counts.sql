SELECT doc_id, n, max(keyword) AS keyword FROM counts GROUP BY doc_id, n
