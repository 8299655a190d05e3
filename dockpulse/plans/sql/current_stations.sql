WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM station_snapshots WHERE key IS NOT NULL) WHERE rn = 1
)
SELECT key, seq, timezone('UTC', event_time) AS event_time, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM cur
