-- Distinct update messages with their UTC fetch day and arrival delay.
ups AS (
  SELECT * FROM page_updates QUALIFY row_number() OVER (PARTITION BY update_id ORDER BY arrived_at) = 1
),
upd AS (
  SELECT *,
    CAST(timezone('UTC', fetched_at) AS DATE) AS day,
    epoch_us(arrived_at) - epoch_us(fetched_at) AS delay_us,
    (regexp_extract(file_path, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\' OR regexp_extract(file_path, '([^/]*)$', 1) LIKE '.%') AS hidden
  FROM ups
)
