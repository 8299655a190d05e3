WITH v AS (
  SELECT key, arg_max(struct_pack(latitude, longitude, dock_bikes, total_bases), seq) AS r FROM station_snapshots WHERE key IS NOT NULL GROUP BY key
), p AS (
  SELECT key, r.dock_bikes AS dock_bikes, r.total_bases AS total_bases, TRY_CAST(r.latitude AS DOUBLE) AS lat, TRY_CAST(r.longitude AS DOUBLE) AS lon FROM v
), q AS (
  SELECT *, (CASE WHEN total_bases = 0 THEN dock_bikes * 100.0::DOUBLE * 'Infinity'::DOUBLE ELSE dock_bikes * 100.0::DOUBLE / total_bases END) AS pct FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), d AS (
  SELECT a.key, b.key AS alternative_key, b.dock_bikes,
         2 * 6371000 * asin(sqrt(least(1, pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2)))) AS distance_m
  FROM q a JOIN q b ON a.pct < 10 AND NOT isnan(a.pct) AND b.pct >= 10 AND isfinite(b.pct)
), k AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY key ORDER BY distance_m, alternative_key) AS INTEGER) AS rank FROM d
)
SELECT key, rank, alternative_key, distance_m, dock_bikes FROM k WHERE rank <= 3
