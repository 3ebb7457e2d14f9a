SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS n_docs
FROM counts a JOIN counts b ON a.doc_id = b.doc_id AND a.keyword < b.keyword
GROUP BY 1, 2
