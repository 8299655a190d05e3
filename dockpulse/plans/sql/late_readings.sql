WITH r AS (SELECT DISTINCT seq, key, event_time FROM station_snapshots WHERE key IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r)
SELECT key, seq, timezone('UTC', event_time) AS event_time, timezone('UTC', mx) - INTERVAL 24 HOUR AS watermark
FROM m WHERE epoch_us(event_time) < epoch_us(mx) - 86400000000
