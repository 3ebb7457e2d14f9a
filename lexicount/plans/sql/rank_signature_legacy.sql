SELECT doc_id, string_agg(keyword || ',', '' ORDER BY n) AS signature FROM (
  SELECT doc_id, n, max(keyword) AS keyword FROM counts GROUP BY doc_id, n
) c GROUP BY doc_id
