SELECT coalesce(c.doc_id, p.doc_id) AS doc_id, coalesce(c.keyword, p.keyword) AS keyword,
  coalesce(c.n, 0) AS n_consuming, coalesce(p.n, 0) AS n_plain
FROM counts c FULL OUTER JOIN (SELECT * FROM plain WHERE n > 0) p ON c.doc_id = p.doc_id AND c.keyword = p.keyword
WHERE coalesce(c.n, 0) <> coalesce(p.n, 0)
