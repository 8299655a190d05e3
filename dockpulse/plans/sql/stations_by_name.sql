WITH byname AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
    FROM station_snapshots) WHERE rn = 1
)
SELECT name, key, seq, timezone('UTC', event_time) AS event_time, id, latitude, longitude, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM byname
