SELECT DISTINCT seq, key, timezone('UTC', event_time) AS event_time, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM station_snapshots
