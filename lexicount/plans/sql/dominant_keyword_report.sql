SELECT keyword, count(*) AS n_docs FROM (
  SELECT doc_id, first(keyword ORDER BY n DESC, keyword) AS keyword FROM counts GROUP BY doc_id
) w GROUP BY keyword
