WITH r AS (SELECT DISTINCT seq, key, id FROM station_snapshots WHERE key IS NULL OR key <> id)
SELECT key, id, count(*) AS readings, min(seq) AS first_seq, max(seq) AS last_seq FROM r GROUP BY key, id
