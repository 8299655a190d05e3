WITH e AS (SELECT DISTINCT * FROM station_edits),
v AS (SELECT * FROM e WHERE station IS NOT NULL AND NOT (station.id IS NULL OR station.latitude IS NULL OR station.longitude IS NULL OR station.name IS NULL OR station.light IS NULL OR station.number IS NULL OR station.address IS NULL OR station.activate IS NULL OR station.no_available IS NULL OR station.total_bases IS NULL OR station.dock_bikes IS NULL OR station.free_bases IS NULL OR station.reservations_count IS NULL)),
m AS (SELECT max(seq) AS mx FROM station_snapshots)
SELECT m.mx + row_number() OVER (ORDER BY submitted_at, edit_id) AS seq, station.id AS key,
       timezone('UTC', submitted_at) AS event_time, station.id AS id, station.latitude AS latitude, station.longitude AS longitude, station.name AS name, station.light AS light, station.number AS number, station.address AS address, station.activate AS activate, station.no_available AS no_available, station.total_bases AS total_bases, station.dock_bikes AS dock_bikes, station.free_bases AS free_bases, station.reservations_count AS reservations_count
FROM v, m
