SELECT doc_id, keyword, CAST(sum((length(low) - length(replace(low, keyword, ''))) // length(keyword)) AS BIGINT) AS n
FROM lines, kw
WHERE low IS NOT NULL
GROUP BY doc_id, keyword
HAVING sum((length(low) - length(replace(low, keyword, ''))) // length(keyword)) > 0
