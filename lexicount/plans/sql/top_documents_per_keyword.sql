SELECT keyword, CAST(r AS INTEGER) AS rank, doc_id, n FROM (
  SELECT keyword, doc_id, n, row_number() OVER (PARTITION BY keyword ORDER BY n DESC, doc_id) AS r FROM counts
) x WHERE r <= 10
