WITH r AS (SELECT DISTINCT seq, key, id, dock_bikes, free_bases, reservations_count, total_bases FROM station_snapshots),
f AS (
  SELECT *, list_filter([
    CASE WHEN dock_bikes < 0 THEN 'negative_bikes' END,
    CASE WHEN dock_bikes > total_bases THEN 'over_capacity' END,
    CASE WHEN total_bases = 0 THEN 'no_capacity' END,
    CASE WHEN free_bases < 0 THEN 'negative_free' END,
    CASE WHEN dock_bikes + free_bases + reservations_count > total_bases THEN 'count_mismatch' END], lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT * FROM f WHERE len(reasons) > 0
