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
), m AS (
  SELECT key, window_start, arg_max(dock_bikes, seq) AS previous_value,
         CAST(sum(delta) AS BIGINT) AS net_change, arg_max(total_bases, seq) AS total_capacity,
         count(*) AS readings
  FROM e GROUP BY key, window_start
), h AS (
  SELECT key, window_start, net_change, total_capacity,
         (CASE WHEN total_capacity = 0 THEN net_change::DOUBLE * 'Infinity'::DOUBLE ELSE net_change::DOUBLE / total_capacity END) * 100.0 AS turnover_pct
  FROM m
)
SELECT key, window_start, previous_value, net_change, total_capacity, readings FROM m
