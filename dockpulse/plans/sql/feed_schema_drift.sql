WITH p AS (SELECT DISTINCT * FROM feed_polls),
e AS (
  SELECT *, CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS env FROM p
), f AS (
  SELECT *, json_extract_string(env, '$.code') AS code, json_extract_string(env, '$.description') AS description,
         json_extract_string(env, '$.whoAmI') AS whoAmI, json_extract_string(env, '$.version') AS version,
         json_extract_string(env, '$.data') AS data FROM e
), g AS (
  SELECT *, CASE WHEN data IS NOT NULL AND json_valid(data) AND json_type(data) = 'OBJECT'
                  AND json_type(data, '$.stations') = 'ARRAY' THEN data END AS dj FROM f
), x AS (
  SELECT poll_seq, event_time, unnest(range(CAST(json_array_length(dj, '$.stations') AS BIGINT))) AS position, dj FROM g WHERE dj IS NOT NULL
), en AS (
  SELECT poll_seq, event_time, position, json_extract(dj, '$.stations[' || position || ']') AS ej FROM x
), k AS (
  SELECT poll_seq, event_time, position, json_keys(ej) AS keys FROM en WHERE json_type(ej) = 'OBJECT'
), ev AS (
  SELECT DISTINCT poll_seq, event_time, position, field, kind FROM (
    SELECT poll_seq, event_time, position, unnest(list_filter(keys, lambda z: z NOT IN ('id', 'latitude', 'longitude', 'name', 'light', 'number', 'address', 'activate', 'no_available', 'total_bases', 'dock_bikes', 'free_bases', 'reservations_count'))) AS field, 'extra' AS kind FROM k
    UNION ALL
    SELECT poll_seq, event_time, position, unnest(list_filter(['id', 'latitude', 'longitude', 'name', 'light', 'number', 'address', 'activate', 'no_available', 'total_bases', 'dock_bikes', 'free_bases', 'reservations_count'], lambda z: NOT list_contains(keys, z))) AS field, 'missing' AS kind FROM k)
)
SELECT field, kind, count(*) AS entries, count(DISTINCT poll_seq) AS polls, timezone('UTC', min(event_time)) AS first_time
FROM ev GROUP BY field, kind
