-- Saved stage lines: one trailing CR dropped, split at the first tab.
sl AS (
  SELECT run_id, stage, file_name, byte_offset, value, regexp_replace(value, '\r$', '') AS v FROM stage_lines
),
kv AS (
  SELECT *, strpos(v, chr(9)) AS tab,
    CASE WHEN strpos(v, chr(9)) > 0 THEN substr(v, 1, strpos(v, chr(9)) - 1) ELSE v END AS k,
    CASE WHEN strpos(v, chr(9)) > 0 THEN substr(v, strpos(v, chr(9)) + 1) END AS rest
  FROM sl
),
count_lines AS (
  SELECT run_id, file_name, byte_offset, value, k, rest,
    trim(rest, ' ' || chr(9)) AS ctext,
    regexp_extract(k, '(?s)^(.*)/([^/]*)$', 1) AS doc_part,
    regexp_extract(k, '(?s)^(.*)/([^/]*)$', 2) AS kw_part,
    strpos(k, '/') > 0 AS has_slash,
    tab
  FROM kv WHERE stage = 'counts'
),
count_checks AS (
  SELECT *,
    CASE
      WHEN tab = 0 THEN 'no_tab'
      WHEN NOT regexp_full_match(coalesce(ctext, ''), '[0-9]+') OR TRY_CAST(ctext AS BIGINT) IS NULL THEN 'bad_count'
      WHEN NOT has_slash OR doc_part = '' OR kw_part = '' THEN 'bad_key'
    END AS reason
  FROM count_lines
),
run_counts AS (
  SELECT run_id, doc_part AS doc_id, kw_part AS keyword, CAST(sum(n) AS BIGINT) AS n FROM (
    SELECT DISTINCT run_id, doc_part, kw_part, CAST(ctext AS BIGINT) AS n FROM count_checks WHERE reason IS NULL
  ) d GROUP BY run_id, doc_part, kw_part
)
