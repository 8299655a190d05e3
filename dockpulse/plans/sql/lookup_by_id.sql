WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM station_snapshots WHERE key IS NOT NULL) WHERE rn = 1
), l AS (SELECT DISTINCT lookup_id, station_id FROM station_lookups WHERE station_id IS NOT NULL)
SELECT l.lookup_id, l.station_id, cur.key IS NOT NULL AS found, cur.seq, cur.id, cur.latitude, cur.longitude, cur.name, cur.light,
       cur.number, cur.address, cur.activate, cur.no_available, cur.total_bases, cur.dock_bikes, cur.free_bases, cur.reservations_count
FROM l LEFT JOIN cur ON cur.key = l.station_id
