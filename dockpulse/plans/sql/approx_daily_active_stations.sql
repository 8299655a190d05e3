SELECT CAST(make_timestamp((epoch_us(event_time) // 86400000000) * 86400000000) AS DATE) AS day,
       count(DISTINCT key) AS stations
FROM station_snapshots WHERE key IS NOT NULL GROUP BY 1
