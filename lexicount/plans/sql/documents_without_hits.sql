SELECT doc_id, count(*) AS n_lines FROM lines
WHERE doc_id NOT IN (SELECT doc_id FROM counts)
GROUP BY doc_id
