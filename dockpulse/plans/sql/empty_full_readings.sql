WITH r AS (SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases FROM station_snapshots WHERE key IS NOT NULL)
SELECT key, CAST(make_timestamp((epoch_us(event_time) // 86400000000) * 86400000000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE dock_bikes = 0 AND total_bases > 0) AS empty,
       count(*) FILTER (WHERE total_bases > 0 AND dock_bikes >= total_bases) AS full,
       count(*) FILTER (WHERE total_bases = 0) AS no_capacity
FROM r GROUP BY 1, 2
