WITH a AS (
  SELECT DISTINCT key, seq, id, latitude, longitude, name, dock_bikes, free_bases,
         CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS availabilityPercentage, event_time
  FROM station_snapshots WHERE key IS NOT NULL
), al AS (SELECT * FROM a WHERE availabilityPercentage < 10.0), k AS (SELECT key, count(*) AS alerts_est FROM al GROUP BY key)
SELECT key, alerts_est FROM k WHERE alerts_est >= (SELECT sum(alerts_est) FROM k) * 0.0075
