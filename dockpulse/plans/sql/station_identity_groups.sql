WITH RECURSIVE e AS (
  SELECT DISTINCT key, name FROM station_snapshots WHERE key IS NOT NULL
), kk AS (
  SELECT DISTINCT a.key AS k1, b.key AS k2 FROM e a JOIN e b ON a.name = b.name
), reach(k, r) AS (
  SELECT k1, k2 FROM kk
  UNION
  SELECT reach.k, kk.k2 FROM reach JOIN kk ON reach.r = kk.k1
), g AS (
  SELECT k AS key, min(r) AS group_key FROM reach GROUP BY k
)
SELECT g.key, g.group_key,
       (SELECT count(*) FROM g g2 WHERE g2.group_key = g.group_key) AS group_size,
       (SELECT count(DISTINCT e.name) FROM e JOIN g g3 ON e.key = g3.key WHERE g3.group_key = g.group_key) AS names
FROM g
