SELECT DISTINCT seq, key, timezone('UTC', event_time) AS event_time,
  make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start,
  make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) + INTERVAL 1 HOUR AS window_end
FROM station_snapshots
