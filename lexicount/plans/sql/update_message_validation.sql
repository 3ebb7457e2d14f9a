SELECT update_id, file_path, reason FROM (
  SELECT update_id, file_path,
    CASE
      WHEN hidden THEN 'hidden_path'
      WHEN op IS NULL OR op NOT IN ('put', 'delete') THEN 'bad_op'
      WHEN op = 'put' AND body IS NULL THEN 'missing_body'
    END AS reason
  FROM upd
) r WHERE reason IS NOT NULL
