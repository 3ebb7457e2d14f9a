SELECT signature, n_docs, CAST(row_number() OVER (ORDER BY n_docs DESC, signature) AS INTEGER) AS position FROM (
  SELECT signature, count(*) AS n_docs FROM (
    SELECT doc_id, string_agg(keyword, ',' ORDER BY n DESC, keyword) AS signature FROM counts GROUP BY doc_id
  ) s GROUP BY signature
) h
