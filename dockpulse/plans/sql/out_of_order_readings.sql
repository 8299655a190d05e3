WITH r AS (SELECT DISTINCT seq, key, event_time FROM station_snapshots WHERE key IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT key, seq, timezone('UTC', event_time) AS event_time, (epoch_us(mx) - epoch_us(event_time)) / 1000000.0 AS behind_seconds
FROM m WHERE event_time < mx
