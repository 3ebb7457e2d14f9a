SELECT regexp_extract(doc_id, '(?s)^(.*)/[^/]*$', 1) AS folder, keyword, count(*) AS n_docs, CAST(sum(n) AS BIGINT) AS hits
FROM counts GROUP BY 1, 2
