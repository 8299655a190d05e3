WITH k AS (SELECT key, max(event_time) AS last_event_time FROM station_snapshots WHERE key IS NOT NULL GROUP BY key),
m AS (SELECT max(last_event_time) AS mx FROM k)
SELECT key, timezone('UTC', last_event_time) AS last_event_time, (epoch_us(mx) - epoch_us(last_event_time)) // 1000000 AS lag_seconds
FROM k, m WHERE epoch_us(mx) - epoch_us(last_event_time) > 3600000000
