SELECT DISTINCT name AS name_key, seq, key, id FROM station_snapshots
