SELECT make_timestamp(epoch_us(changed_at))::DATE AS change_date, kind,
       count(*) FILTER (change_type <> 'delete') AS n_puts,
       count(*) FILTER (change_type = 'delete') AS n_deletes,
       count(DISTINCT pub_key) AS n_papers,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 86400000000) AS n_late
FROM usable_changes
GROUP BY ALL
