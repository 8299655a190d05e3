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
), used AS (
  SELECT * FROM g WHERE dj IS NOT NULL
    AND coalesce(list_bool_and(list_transform(json_extract(dj, '$.stations[*]'), lambda x: coalesce(json_type(x, '$.latitude') = 'VARCHAR' AND json_type(x, '$.longitude') = 'VARCHAR' AND json_type(x, '$.name') = 'VARCHAR' AND json_type(x, '$.number') = 'VARCHAR' AND json_type(x, '$.address') = 'VARCHAR', false))), true)
), x AS (
  SELECT poll_seq, event_time, unnest(range(CAST(json_array_length(dj, '$.stations') AS BIGINT))) AS position, dj FROM used
), en AS (
  SELECT poll_seq, event_time, position, json_extract(dj, '$.stations[' || position || ']') AS ej FROM x
), rows AS (
  SELECT poll_seq * 1000000 + position AS seq, event_time, coalesce(CAST(json_extract_string(ej, '$.id') AS INTEGER), 0) AS id, json_extract_string(ej, '$.latitude') AS latitude, json_extract_string(ej, '$.longitude') AS longitude, json_extract_string(ej, '$.name') AS name, coalesce(CAST(json_extract_string(ej, '$.light') AS INTEGER), 0) AS light, json_extract_string(ej, '$.number') AS number, json_extract_string(ej, '$.address') AS address, coalesce(CAST(json_extract_string(ej, '$.activate') AS INTEGER), 0) AS activate, coalesce(CAST(json_extract_string(ej, '$.no_available') AS INTEGER), 0) AS no_available, coalesce(CAST(json_extract_string(ej, '$.total_bases') AS INTEGER), 0) AS total_bases, coalesce(CAST(json_extract_string(ej, '$.dock_bikes') AS INTEGER), 0) AS dock_bikes, coalesce(CAST(json_extract_string(ej, '$.free_bases') AS INTEGER), 0) AS free_bases, coalesce(CAST(json_extract_string(ej, '$.reservations_count') AS INTEGER), 0) AS reservations_count FROM en
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM rows
)
SELECT id AS key, seq, timezone('UTC', event_time) AS event_time, id, latitude, longitude, name, light, number, address, activate, no_available, total_bases, dock_bikes, free_bases, reservations_count FROM r WHERE rn = 1
