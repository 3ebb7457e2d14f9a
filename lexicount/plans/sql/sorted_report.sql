SELECT CAST(row_number() OVER (ORDER BY signature) AS INTEGER) AS position, signature, n_docs FROM (
  SELECT signature, count(*) AS n_docs FROM (
    SELECT doc_id, string_agg(keyword || ',', '' ORDER BY n) AS signature FROM (
      SELECT doc_id, n, max(keyword) AS keyword FROM counts GROUP BY doc_id, n
    ) c GROUP BY doc_id
  ) s GROUP BY signature
) h
