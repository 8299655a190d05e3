WITH r AS (SELECT DISTINCT seq, key, event_time, dock_bikes, total_bases, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS pct FROM station_snapshots WHERE key IS NOT NULL)
SELECT key, CAST(make_timestamp((epoch_us(event_time) // 86400000000) * 86400000000) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE isfinite(pct)) AS finite,
       min(pct) FILTER (WHERE isfinite(pct)) AS min_pct,
       max(pct) FILTER (WHERE isfinite(pct)) AS max_pct,
       avg(pct) FILTER (WHERE isfinite(pct)) AS avg_pct,
       avg(dock_bikes) AS avg_bikes
FROM r GROUP BY 1, 2
