SELECT p.topic, kw.keyword, count(DISTINCT p.doc_id) AS n_pages,
  count(c.doc_id) AS n_docs, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS hits
FROM (
  SELECT file_path AS doc_id, first(topic ORDER BY labeled_at DESC) AS topic FROM doc_topics GROUP BY file_path
) p
JOIN (SELECT DISTINCT doc_id FROM lines) d ON d.doc_id = p.doc_id
CROSS JOIN kw
LEFT JOIN counts c ON c.doc_id = p.doc_id AND c.keyword = kw.keyword
WHERE p.topic IS NOT NULL
GROUP BY p.topic, kw.keyword
