SELECT doc_id, keyword, n, n / sum(n) OVER (PARTITION BY doc_id) AS share FROM counts
