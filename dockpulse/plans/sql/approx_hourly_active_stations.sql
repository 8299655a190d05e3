SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start, count(DISTINCT key) AS stations
FROM station_snapshots WHERE key IS NOT NULL GROUP BY 1
