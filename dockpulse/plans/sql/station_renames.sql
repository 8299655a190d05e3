WITH r AS (SELECT DISTINCT seq, key, event_time, name FROM station_snapshots WHERE key IS NOT NULL),
l AS (SELECT *, lag(name) OVER (PARTITION BY key ORDER BY seq) AS old_name,
             lag(seq) OVER (PARTITION BY key ORDER BY seq) AS prev_seq FROM r)
SELECT key, seq, timezone('UTC', event_time) AS event_time, old_name, name AS new_name
FROM l WHERE prev_seq IS NOT NULL AND old_name IS DISTINCT FROM name
