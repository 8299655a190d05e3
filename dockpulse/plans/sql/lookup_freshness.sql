WITH a AS (SELECT seq, min(arrived_at) AS arrived_at FROM reading_arrivals GROUP BY seq),
r AS (SELECT DISTINCT s.seq, s.key, s.name, s.event_time, a.arrived_at FROM station_snapshots s JOIN a USING (seq)),
l AS (SELECT DISTINCT * FROM station_lookups WHERE station_id IS NOT NULL OR station_name IS NOT NULL),
b AS (
  SELECT l.lookup_id, max(r.seq) AS seq, arg_max(r.event_time, r.seq) AS event_time
  FROM l JOIN r ON r.arrived_at <= l.asked_at AND CASE WHEN station_id IS NOT NULL THEN r.key = station_id ELSE r.name = station_name END
  GROUP BY l.lookup_id
)
SELECT lookup_id, timezone('UTC', asked_at) AS asked_at, seq, timezone('UTC', event_time) AS event_time,
       (epoch_us(asked_at) - epoch_us(event_time)) / 1e6 AS age_seconds
FROM l LEFT JOIN b USING (lookup_id)
