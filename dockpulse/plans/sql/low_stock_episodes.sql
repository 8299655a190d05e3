WITH r AS (
  SELECT DISTINCT seq, key, event_time, CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE) * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE) / total_bases END AS pct FROM station_snapshots WHERE key IS NOT NULL
), b AS (
  SELECT *, pct < 10.0 AS low,
         max(CASE WHEN NOT (pct < 10.0) THEN seq END) OVER (PARTITION BY key ORDER BY seq ROWS UNBOUNDED PRECEDING) AS anchor,
         max(seq) OVER (PARTITION BY key) AS last_seq
  FROM r
)
SELECT key, min(seq) AS start_seq, max(seq) AS end_seq,
       timezone('UTC', arg_min(event_time, seq)) AS start_time, timezone('UTC', arg_max(event_time, seq)) AS end_time,
       count(*) AS readings, min(pct) AS min_availability, max(seq) = max(last_seq) AS open
FROM b WHERE low GROUP BY key, anchor
