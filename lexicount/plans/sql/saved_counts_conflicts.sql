SELECT doc_id, keyword, count(*) AS n_runs, min(n) AS min_n, max(n) AS max_n
FROM run_counts GROUP BY doc_id, keyword HAVING count(*) >= 2 AND min(n) <> max(n)
