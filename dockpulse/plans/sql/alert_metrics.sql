WITH a AS (
  SELECT DISTINCT key, seq, id, latitude, longitude, name, dock_bikes, free_bases,
         CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS availabilityPercentage, event_time
  FROM station_snapshots WHERE key IS NOT NULL
), al AS (SELECT * FROM a WHERE availabilityPercentage < 10.0)
SELECT make_timestamp((epoch_us(event_time) // 3600000000) * 3600000000) AS window_start, count(*) AS alerts, count(DISTINCT key) AS stations,
       min(availabilityPercentage) AS min_availability
FROM al GROUP BY 1
