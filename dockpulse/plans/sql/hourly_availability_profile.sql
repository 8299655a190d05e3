WITH r AS (SELECT DISTINCT seq, key, event_time, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS pct FROM station_snapshots WHERE key IS NOT NULL)
SELECT key, CAST((epoch_us(event_time) // 3600000000) % 24 AS INTEGER) AS hour, count(*) AS readings, avg(pct) AS avg_pct,
       avg(CASE WHEN pct < 10.0 THEN 1.0 ELSE 0.0 END) AS low_share
FROM r WHERE isfinite(pct) GROUP BY 1, 2
