WITH e AS (SELECT DISTINCT * FROM station_edits),
known AS (SELECT key AS i FROM station_snapshots WHERE key IS NOT NULL UNION SELECT id FROM station_snapshots),
p AS (SELECT *, lag(submitted_at) OVER (PARTITION BY station, submitted_by ORDER BY submitted_at, edit_id) AS prev_at FROM e),
f AS (
  SELECT edit_id, submitted_by, list_filter([
    CASE WHEN station IS NULL THEN 'null_station' END,
    CASE WHEN station IS NOT NULL AND (station.id IS NULL OR station.latitude IS NULL OR station.longitude IS NULL OR station.name IS NULL OR station.light IS NULL OR station.number IS NULL OR station.address IS NULL OR station.activate IS NULL OR station.no_available IS NULL OR station.total_bases IS NULL OR station.dock_bikes IS NULL OR station.free_bases IS NULL OR station.reservations_count IS NULL) THEN 'null_field' END,
    CASE WHEN station IS NOT NULL AND station.id IS NOT NULL AND station.id NOT IN (SELECT i FROM known) THEN 'unknown_id' END,
    CASE WHEN station IS NOT NULL AND station.total_bases = 0 THEN 'zero_capacity' END,
    CASE WHEN station IS NOT NULL AND prev_at IS NOT NULL AND epoch_us(submitted_at) - epoch_us(prev_at) <= 10000000 THEN 'resubmitted' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT * FROM f WHERE len(reasons) > 0
