WITH r AS (
  SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases
  FROM station_snapshots WHERE key IS NOT NULL
), m AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx FROM r
), ok AS (
  SELECT * FROM m WHERE mx IS NULL OR epoch_us(event_time) >= epoch_us(mx) - 86400000000
), w AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start FROM ok
), d AS (
  SELECT *, lag(dock_bikes) OVER (PARTITION BY key, window_start ORDER BY seq) AS prev FROM w
), e AS (
  SELECT *, CAST(CASE WHEN prev IS NULL OR prev = -1 THEN 0 ELSE abs(dock_bikes - prev) END AS BIGINT) AS delta FROM d
), run AS (
  SELECT key, seq, window_start,
         CAST(sum(delta) OVER (PARTITION BY key, window_start ORDER BY seq ROWS UNBOUNDED PRECEDING) AS BIGINT) AS net_change,
         total_bases AS total_capacity
  FROM e
)
SELECT key, seq, window_start, net_change, total_capacity, (CASE WHEN total_capacity = 0 THEN net_change::DOUBLE * 'Infinity'::DOUBLE ELSE net_change::DOUBLE / total_capacity END) * 100.0 AS turnover_pct FROM run
