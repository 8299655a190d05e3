WITH r AS (SELECT DISTINCT seq, key, event_time, total_bases FROM station_snapshots WHERE key IS NOT NULL),
l AS (SELECT *, lag(total_bases) OVER (PARTITION BY key ORDER BY seq) AS old_capacity FROM r)
SELECT key, seq, timezone('UTC', event_time) AS event_time, old_capacity, total_bases AS new_capacity
FROM l WHERE old_capacity IS NOT NULL AND old_capacity <> total_bases
