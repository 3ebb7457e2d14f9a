SELECT regexp_extract(doc_id, '(?s)^(.*)/[^/]*$', 1) AS folder, signature, count(*) AS n_docs FROM (
  SELECT doc_id, string_agg(keyword, ',' ORDER BY n DESC, keyword) AS signature FROM counts GROUP BY doc_id
) s GROUP BY 1, 2
