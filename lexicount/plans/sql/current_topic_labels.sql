SELECT file_path AS doc_id,
  first(topic ORDER BY labeled_at DESC) AS topic,
  max(labeled_at) AS labeled_at,
  first(labeler ORDER BY labeled_at DESC) AS labeler,
  count(*) AS n_labels
FROM doc_topics GROUP BY file_path
