WITH nh AS (
  SELECT ((epoch_us(max(event_time)) // 1000000) // 3600 + 1) % 24 AS h FROM station_snapshots
), r AS (
  SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases FROM station_snapshots
  WHERE key IS NOT NULL AND total_bases > 0
), prof AS (
  SELECT key, avg(CASE WHEN (dock_bikes * 100.0::DOUBLE) / total_bases < 10.0 THEN 1.0 ELSE 0.0 END) AS low_share,
         avg(CASE WHEN (dock_bikes * 100.0::DOUBLE) / total_bases > 90.0 THEN 1.0 ELSE 0.0 END) AS high_share
  FROM r, nh WHERE (epoch_us(event_time) // 3600000000) % 24 = nh.h GROUP BY key
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM station_snapshots WHERE key IS NOT NULL) WHERE rn = 1 AND total_bases > 0
), j AS (
  SELECT cur.key, cur.name, cur.dock_bikes, cur.total_bases, prof.low_share, prof.high_share,
         CAST(round(total_bases * 0.5) AS INTEGER) AS goal
  FROM cur JOIN prof ON cur.key = prof.key
), a AS (
  SELECT *, low_share >= 0.15 AND dock_bikes < goal AS want_in,
            high_share >= 0.15 AND dock_bikes > goal AS want_out FROM j
), b AS (
  SELECT *, CASE WHEN want_in AND (NOT want_out OR low_share >= high_share) THEN 'deliver'
                 WHEN want_out THEN 'collect' END AS action FROM a
)
SELECT key, name, dock_bikes, total_bases, low_share, high_share, action,
       CAST(CASE WHEN action = 'deliver' THEN goal - greatest(dock_bikes, 0) ELSE dock_bikes - goal END AS INTEGER) AS bikes_to_move
FROM b WHERE action IS NOT NULL
