WITH byname AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq DESC) AS rn
    FROM station_snapshots) WHERE rn = 1
), l AS (SELECT DISTINCT lookup_id, station_name FROM station_lookups WHERE station_id IS NULL AND station_name IS NOT NULL)
SELECT l.lookup_id, l.station_name, b.name IS NOT NULL AS found, b.key, b.seq, b.id, b.latitude, b.longitude, b.name, b.light,
       b.number, b.address, b.activate, b.no_available, b.total_bases, b.dock_bikes, b.free_bases, b.reservations_count
FROM l LEFT JOIN byname b ON b.name = l.station_name
