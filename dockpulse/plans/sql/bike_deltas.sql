WITH r AS (
  SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases
  FROM station_snapshots WHERE key IS NOT NULL
), w AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start FROM r
), d AS (
  SELECT *, lag(dock_bikes) OVER (PARTITION BY key, window_start ORDER BY seq) AS prev FROM w
), e AS (
  SELECT *, CAST(CASE WHEN prev IS NULL OR prev = -1 THEN 0 ELSE abs(dock_bikes - prev) END AS BIGINT) AS delta
  FROM d
)
SELECT key, seq, window_start, dock_bikes, delta FROM e
