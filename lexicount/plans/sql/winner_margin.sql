SELECT doc_id,
  max(CASE WHEN r = 1 THEN keyword END) AS winner,
  max(CASE WHEN r = 1 THEN n END) AS n_first,
  max(CASE WHEN r = 2 THEN keyword END) AS runner_up,
  coalesce(max(CASE WHEN r = 2 THEN n END), 0) AS n_second,
  max(CASE WHEN r = 1 THEN n END) - coalesce(max(CASE WHEN r = 2 THEN n END), 0) AS margin
FROM (SELECT doc_id, keyword, n, row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, keyword) AS r FROM counts) x
GROUP BY doc_id
