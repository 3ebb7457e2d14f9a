SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY byte_offset) AS line_no, line, CAST(NULL AS BIGINT) AS update_id
FROM lines
WHERE doc_id NOT IN (
  SELECT file_path FROM upd WHERE NOT hidden AND op IN ('put', 'delete') AND NOT (op = 'put' AND body IS NULL)
    AND arrived_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
UNION ALL
SELECT file_path, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line, update_id FROM (
  SELECT file_path, update_id, string_split(body, chr(10)) AS parts FROM (
    SELECT * FROM upd WHERE NOT hidden AND op IN ('put', 'delete') AND NOT (op = 'put' AND body IS NULL)
      AND arrived_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY fetched_at DESC, update_id DESC) = 1
  ) w WHERE op = 'put'
) p
