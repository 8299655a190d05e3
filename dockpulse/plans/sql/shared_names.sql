SELECT name, count(DISTINCT key) AS keys, list_sort(list(DISTINCT key)) AS key_list, arg_max(key, seq) AS last_key
FROM station_snapshots WHERE key IS NOT NULL GROUP BY name HAVING count(DISTINCT key) >= 2
