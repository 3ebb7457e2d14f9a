SELECT doc_id, n, list(keyword ORDER BY keyword) AS keywords FROM (
  SELECT doc_id, keyword, n, max(n) OVER (PARTITION BY doc_id) AS top FROM counts
) x WHERE n = top GROUP BY doc_id, n HAVING count(*) >= 2
