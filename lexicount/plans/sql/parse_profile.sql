SELECT run_id, file_name, byte_offset, CAST(item_no AS INTEGER) AS item_no, doc_id, raw,
  CASE WHEN ok THEN regexp_extract(raw, '(?s)^(.*)-([^-]*)$', 1) END AS keyword,
  CASE WHEN ok THEN TRY_CAST(regexp_extract(raw, '(?s)^(.*)-([^-]*)$', 2) AS BIGINT) END AS n
FROM (
  SELECT *, regexp_full_match(raw, '(?s).+-[0-9]+') AS ok FROM (
    SELECT run_id, file_name, byte_offset, doc_id, raw, row_number() OVER (PARTITION BY run_id, file_name, byte_offset ORDER BY pos) AS item_no
    FROM (
      SELECT run_id, file_name, byte_offset, k AS doc_id, trim(unnest(string_split(rest, ',')), ' ') AS raw,
             generate_subscripts(string_split(rest, ','), 1) AS pos
      FROM kv WHERE stage = 'profiles' AND tab > 0
    ) a WHERE raw <> ''
  ) b
) c
