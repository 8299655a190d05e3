WITH r AS (
  SELECT key, event_time AS t, arg_max(dock_bikes > 0 AND total_bases > 0, seq) AS offers
  FROM station_snapshots WHERE key IS NOT NULL AND dock_bikes >= 0 GROUP BY ALL
), held AS (
  SELECT *, lead(t) OVER (PARTITION BY key ORDER BY t) AS until FROM r
), v AS (
  SELECT key, arg_max(struct_pack(latitude, longitude), seq) AS p, min(event_time) AS first_t, max(event_time) AS last_t
  FROM station_snapshots WHERE key IS NOT NULL AND dock_bikes >= 0 GROUP BY key
), s AS (
  SELECT key, first_t, last_t, TRY_CAST(p.latitude AS DOUBLE) AS lat, TRY_CAST(p.longitude AS DOUBLE) AS lon FROM v
), q AS (
  SELECT * FROM s WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), area AS (
  SELECT a.key, b.key AS member FROM q a JOIN q b ON a.key = b.key OR
    2 * 6371000 * asin(sqrt(least(1, pow(sin((radians(a.lat) - radians(b.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(a.lon) - radians(b.lon)) / 2), 2)))) <= 500
), e AS (
  SELECT a.key, h.t AS t, 1 AS change FROM area a JOIN held h ON h.key = a.member WHERE h.offers AND h.until IS NOT NULL
  UNION ALL SELECT a.key, h.until, -1 FROM area a JOIN held h ON h.key = a.member WHERE h.offers AND h.until IS NOT NULL
  UNION ALL SELECT key, unnest([first_t, last_t]), 0 FROM q
), c AS (
  SELECT key, t, sum(change) AS change FROM e GROUP BY key, t
), n AS (
  SELECT key, t, sum(change) OVER w AS offering, lead(t) OVER w AS until FROM c WINDOW w AS (PARTITION BY key ORDER BY t)
), z AS (
  SELECT n.key, greatest(t, first_t) AS a, least(until, last_t) AS b FROM n JOIN q USING (key)
  WHERE offering = 0 AND greatest(t, first_t) < least(until, last_t)
), g AS (
  SELECT *, coalesce(a > lag(b) OVER (PARTITION BY key ORDER BY a), true) AS starts FROM z
), i AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY key ORDER BY a) AS period FROM g
)
SELECT key, timezone('UTC', min(a)) AS from_time, timezone('UTC', max(b)) AS until_time,
       (SELECT count(*) FROM area WHERE area.key = i.key) AS stations
FROM i GROUP BY key, period
