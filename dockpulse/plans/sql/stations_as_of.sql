WITH t AS (
  SELECT (epoch_us(min(event_time)) + epoch_us(max(event_time))) // 2 AS t_us FROM station_snapshots
), ranked AS (
  SELECT s.*, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM station_snapshots s, t WHERE key IS NOT NULL AND epoch_us(s.event_time) <= t.t_us
)
SELECT key, seq, timezone('UTC', event_time) AS event_time, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM ranked WHERE rn = 1
