WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM station_snapshots WHERE key IS NOT NULL) WHERE rn = 1
)
SELECT key, to_json({'id': id, 'latitude': latitude, 'longitude': longitude, 'name': name, 'light': light,
  'number': number, 'address': address, 'activate': activate, 'no_available': no_available,
  'total_bases': total_bases, 'dock_bikes': dock_bikes, 'free_bases': free_bases,
  'reservations_count': reservations_count})::VARCHAR AS json FROM cur
