SELECT run_id, file_name, byte_offset,
  CASE WHEN has_slash THEN doc_part END AS doc_id,
  CASE WHEN has_slash THEN kw_part ELSE k END AS keyword
FROM count_lines WHERE tab > 0
