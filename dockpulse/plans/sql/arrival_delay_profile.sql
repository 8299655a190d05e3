WITH r AS (SELECT DISTINCT seq, key, event_time FROM station_snapshots WHERE key IS NOT NULL),
a AS (SELECT seq, min(arrived_at) AS arrived_at FROM reading_arrivals GROUP BY seq),
d AS (SELECT key, CAST(timezone('UTC', event_time) AS DATE) AS day, (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay FROM r JOIN a USING (seq)),
n AS (SELECT *, row_number() OVER (PARTITION BY key, day ORDER BY delay) AS i, count(*) OVER (PARTITION BY key, day) AS n FROM d)
SELECT key, day, count(*) AS readings, min(delay) AS min_delay, min(delay) FILTER (i = (50 * n + 99) // 100) AS p50_delay,
       min(delay) FILTER (i = (99 * n + 99) // 100) AS p99_delay, max(delay) AS max_delay
FROM n GROUP BY key, day
