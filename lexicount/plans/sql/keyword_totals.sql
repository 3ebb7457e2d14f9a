SELECT kw.keyword,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS hits,
  count(c.doc_id) AS n_docs,
  count(c.doc_id) / (SELECT count(DISTINCT doc_id) FROM lines) AS share_docs
FROM kw LEFT JOIN counts c ON c.keyword = kw.keyword
GROUP BY kw.keyword
