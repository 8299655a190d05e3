WITH l AS (SELECT DISTINCT lookup_id, station_id, station_name FROM station_lookups),
keys AS (SELECT DISTINCT key FROM station_snapshots WHERE key IS NOT NULL),
names AS (SELECT DISTINCT name FROM station_snapshots),
loose AS (SELECT DISTINCT lower(trim(nfc_normalize(name))) AS ln FROM names)
SELECT lookup_id, station_id, station_name,
  CASE WHEN station_id IS NULL AND station_name IS NULL THEN 'empty_request'
       WHEN station_id IS NOT NULL THEN 'unknown_id'
       WHEN lower(trim(nfc_normalize(station_name))) IN (SELECT ln FROM loose) THEN 'near_name'
       ELSE 'unknown_name' END AS reason
FROM l
WHERE (station_id IS NULL AND station_name IS NULL)
   OR (station_id IS NOT NULL AND station_id NOT IN (SELECT key FROM keys))
   OR (station_id IS NULL AND station_name IS NOT NULL AND station_name NOT IN (SELECT name FROM names))
