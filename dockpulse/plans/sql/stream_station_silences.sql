WITH r AS (SELECT DISTINCT seq, key, event_time FROM station_snapshots WHERE key IS NOT NULL),
m AS (SELECT *, max(event_time) OVER (PARTITION BY key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM r),
k AS (SELECT key, max(event_time) AS last FROM r GROUP BY key)
SELECT key, timezone('UTC', before) AS silent_from, timezone('UTC', event_time) AS silent_until FROM m WHERE event_time > before + INTERVAL 120 SECOND
UNION ALL
SELECT key, timezone('UTC', last), NULL FROM k WHERE last + INTERVAL 120 SECOND < (SELECT max(last) FROM k)
