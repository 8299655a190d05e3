WITH appended AS (
WITH e AS (SELECT DISTINCT * FROM station_edits),
v AS (SELECT * FROM e WHERE station IS NOT NULL AND NOT (station.id IS NULL OR station.latitude IS NULL OR station.longitude IS NULL OR station.name IS NULL OR station.light IS NULL OR station.number IS NULL OR station.address IS NULL OR station.activate IS NULL OR station.no_available IS NULL OR station.total_bases IS NULL OR station.dock_bikes IS NULL OR station.free_bases IS NULL OR station.reservations_count IS NULL)),
m AS (SELECT max(seq) AS mx FROM station_snapshots)
SELECT m.mx + row_number() OVER (ORDER BY submitted_at, edit_id) AS seq, station.id AS key,
       timezone('UTC', submitted_at) AS event_time, station.id AS id, station.latitude AS latitude, station.longitude AS longitude, station.name AS name, station.light AS light, station.number AS number, station.address AS address, station.activate AS activate, station.no_available AS no_available, station.total_bases AS total_bases, station.dock_bikes AS dock_bikes, station.free_bases AS free_bases, station.reservations_count AS reservations_count
FROM v, m
), h AS (
  SELECT key, seq, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM station_snapshots UNION ALL SELECT key, seq, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM appended
), k AS (
  SELECT arg_max(h, seq) AS r FROM h WHERE key IS NOT NULL GROUP BY key
), n AS (
  SELECT arg_max(h, seq) AS r FROM h GROUP BY name
), l AS (SELECT DISTINCT * FROM station_lookups)
SELECT lookup_id, CASE WHEN station_id IS NOT NULL THEN 'id' WHEN station_name IS NOT NULL THEN 'name' ELSE 'none' END AS asked_by,
       coalesce(k.r, n.r) IS NOT NULL AS found, coalesce(k.r, n.r).key AS key, coalesce(k.r, n.r).seq AS seq, coalesce(k.r, n.r).id AS id, coalesce(k.r, n.r).latitude AS latitude, coalesce(k.r, n.r).longitude AS longitude, coalesce(k.r, n.r).name AS name, coalesce(k.r, n.r).light AS light, coalesce(k.r, n.r).number AS number, coalesce(k.r, n.r).address AS address, coalesce(k.r, n.r).activate AS activate, coalesce(k.r, n.r).no_available AS no_available, coalesce(k.r, n.r).total_bases AS total_bases, coalesce(k.r, n.r).dock_bikes AS dock_bikes, coalesce(k.r, n.r).free_bases AS free_bases, coalesce(k.r, n.r).reservations_count AS reservations_count
FROM l LEFT JOIN k ON k.r.key = station_id LEFT JOIN n ON station_id IS NULL AND n.r.name = station_name
