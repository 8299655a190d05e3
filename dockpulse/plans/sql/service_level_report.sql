WITH r AS (
  SELECT key, epoch_us(event_time) AS t, arg_max(dock_bikes, seq) AS bikes, arg_max(total_bases, seq) AS docks
  FROM station_snapshots WHERE key IS NOT NULL AND dock_bikes >= 0 GROUP BY ALL
), p AS (
  SELECT *, lead(t) OVER (PARTITION BY key ORDER BY t) AS until FROM r
), d AS (
  SELECT *, unnest(range(t // 86400000000, (until - 1) // 86400000000 + 1)) AS day FROM p WHERE until IS NOT NULL
), s AS (
  SELECT *, (least(until, (day + 1) * 86400000000) - greatest(t, day * 86400000000)) / 1e6 AS seconds FROM d
)
SELECT key, DATE '1970-01-01' + CAST(day AS INTEGER) AS day, sum(seconds) AS observed_seconds,
       coalesce(sum(seconds) FILTER (docks <= 0), 0) AS closed_seconds,
       coalesce(sum(seconds) FILTER (docks > 0 AND bikes = 0), 0) AS empty_seconds,
       coalesce(sum(seconds) FILTER (docks > 0 AND bikes > 0 AND bikes >= docks), 0) AS full_seconds
FROM s GROUP BY key, day
