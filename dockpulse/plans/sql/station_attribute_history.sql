WITH r AS (
  SELECT DISTINCT seq, key, event_time, id, name, latitude, longitude, number, address, total_bases FROM station_snapshots WHERE key IS NOT NULL
), s AS (
  SELECT *, CASE WHEN lag(seq) OVER k IS NULL OR id IS DISTINCT FROM lag(id) OVER k OR name IS DISTINCT FROM lag(name) OVER k OR latitude IS DISTINCT FROM lag(latitude) OVER k OR longitude IS DISTINCT FROM lag(longitude) OVER k OR number IS DISTINCT FROM lag(number) OVER k OR address IS DISTINCT FROM lag(address) OVER k OR total_bases IS DISTINCT FROM lag(total_bases) OVER k THEN seq END AS start,
         max(seq) OVER (PARTITION BY key) AS last_seq
  FROM r WINDOW k AS (PARTITION BY key ORDER BY seq)
), p AS (
  SELECT *, max(start) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS from_seq FROM s
)
SELECT key, any_value(id) AS id, any_value(name) AS name, any_value(latitude) AS latitude, any_value(longitude) AS longitude, any_value(number) AS number, any_value(address) AS address, any_value(total_bases) AS total_bases,
       from_seq, max(seq) AS to_seq, timezone('UTC', arg_min(event_time, seq)) AS from_time,
       max(seq) = max(last_seq) AS is_current
FROM p GROUP BY key, from_seq
