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
), daily AS (
  SELECT key, CAST(make_timestamp((epoch_us(event_time) // 86400000000) * 86400000000) AS DATE) AS day,
         count(*) AS readings,
         count(*) FILTER (WHERE pct < 10.0) AS low_readings,
         min(pct) FILTER (WHERE isfinite(pct)) AS min_pct,
         avg(pct) FILTER (WHERE isfinite(pct)) AS avg_pct
  FROM (SELECT *, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE
                       ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS pct FROM r) x
  GROUP BY 1, 2
), moves AS (
  SELECT key, CAST(window_start AS DATE) AS day, count(*) AS hours, CAST(sum(net_change) AS BIGINT) AS movement,
         max(turnover_pct) FILTER (WHERE isfinite(turnover_pct)) AS peak_turnover_pct
  FROM h GROUP BY 1, 2
)
SELECT d.key, d.day, d.readings, d.low_readings, d.min_pct, d.avg_pct, m.hours, m.movement, m.peak_turnover_pct
FROM daily d JOIN moves m ON d.key = m.key AND d.day = m.day
