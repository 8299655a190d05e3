SELECT topic, arg_min(partition, (partition, "offset")) AS partition, arg_min("offset", (partition, "offset")) AS first_offset,
       timezone('UTC', timestamp) AS timestamp, count(*) AS copies
FROM station_log GROUP BY topic, key, value, timestamp HAVING count(*) >= 2
