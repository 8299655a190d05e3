WITH r AS (
  SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases FROM station_snapshots WHERE key IS NOT NULL
), m AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start,
         coalesce(epoch_us(event_time) < epoch_us(max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - 86400000000, false) AS is_late
  FROM r
), e AS (SELECT 'full' AS kind, * FROM m UNION ALL SELECT 'stream', * FROM m WHERE NOT is_late),
d AS (SELECT *, lag(dock_bikes) OVER (PARTITION BY kind, key, window_start ORDER BY seq) AS prev FROM e),
h AS (
  SELECT kind, key, window_start, count(*) AS readings, count(*) FILTER (is_late) AS late, arg_max(total_bases, seq) AS docks,
         CAST(sum(CASE WHEN prev IS NULL OR prev = -1 THEN 0 ELSE abs(dock_bikes - prev) END) AS BIGINT) AS net_change
  FROM d GROUP BY kind, key, window_start
), t AS (
  SELECT *, (CASE WHEN docks = 0 THEN net_change::DOUBLE * 'Infinity'::DOUBLE ELSE net_change::DOUBLE / docks END) * 100.0 AS pct FROM h
)
SELECT f.key, f.window_start, f.readings, f.late, f.net_change AS full_net_change, f.pct AS full_turnover_pct,
       s.net_change AS stream_net_change, s.pct AS stream_turnover_pct, f.pct IS DISTINCT FROM s.pct AS differs
FROM t f LEFT JOIN t s ON s.kind = 'stream' AND s.key = f.key AND s.window_start = f.window_start
WHERE f.kind = 'full' AND f.late > 0
