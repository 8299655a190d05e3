WITH r AS (
  SELECT DISTINCT seq, key, epoch_us(event_time) AS t, dock_bikes, total_bases FROM station_snapshots
  WHERE key IS NOT NULL AND dock_bikes >= 0
), m AS (
  SELECT unnest(range((min(t) + 3599999999) // 3600000000, max(t) // 3600000000 + 1)) AS hour FROM r
), l AS (
  SELECT hour, key, arg_max(dock_bikes, (t, seq)) AS bikes, arg_max(total_bases, (t, seq)) AS docks
  FROM m JOIN r ON t <= hour * 3600000000 GROUP BY hour, key
)
SELECT make_timestamp(hour * 3600000000) AS at, count(*) AS stations, CAST(sum(bikes) AS BIGINT) AS docked, CAST(sum(docks) AS BIGINT) AS capacity
FROM l GROUP BY hour
