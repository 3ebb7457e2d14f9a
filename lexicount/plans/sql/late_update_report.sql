SELECT day, count(*) AS n_updates, CAST(sum(CASE WHEN delay_us > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS n_late,
       max(delay_us) AS max_delay_us
FROM upd GROUP BY day
