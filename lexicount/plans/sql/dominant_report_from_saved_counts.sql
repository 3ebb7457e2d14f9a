SELECT run_id, keyword, count(*) AS n_docs FROM (
  SELECT run_id, doc_id, first(keyword ORDER BY n DESC, keyword) AS keyword
  FROM run_counts WHERE n > 0 GROUP BY run_id, doc_id
) w GROUP BY run_id, keyword
