WITH r AS (SELECT DISTINCT seq, key, id, dock_bikes, total_bases, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS availability_pct FROM station_snapshots)
SELECT * FROM r WHERE availability_pct < 10.0
