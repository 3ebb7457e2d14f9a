SELECT p.topic, w.keyword AS winner, count(*) AS n_docs
FROM (
  SELECT file_path AS doc_id, first(topic ORDER BY labeled_at DESC) AS topic FROM doc_topics GROUP BY file_path
) p
JOIN (SELECT DISTINCT doc_id FROM lines) d ON d.doc_id = p.doc_id
LEFT JOIN (SELECT doc_id, first(keyword ORDER BY n DESC, keyword) AS keyword FROM counts GROUP BY doc_id) w ON w.doc_id = p.doc_id
WHERE p.topic IS NOT NULL
GROUP BY p.topic, w.keyword
