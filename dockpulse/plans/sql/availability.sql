SELECT DISTINCT seq, key, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS availability_pct FROM station_snapshots
