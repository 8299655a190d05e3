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
)
SELECT poll_seq, CAST(position AS INTEGER) AS position, timezone('UTC', event_time) AS event_time, CAST(json_extract_string(ej, '$.id') AS INTEGER) AS id, json_extract_string(ej, '$.latitude') AS latitude, json_extract_string(ej, '$.longitude') AS longitude, json_extract_string(ej, '$.name') AS name, CAST(json_extract_string(ej, '$.light') AS INTEGER) AS light, json_extract_string(ej, '$.number') AS number, json_extract_string(ej, '$.address') AS address, CAST(json_extract_string(ej, '$.activate') AS INTEGER) AS activate, CAST(json_extract_string(ej, '$.no_available') AS INTEGER) AS no_available, CAST(json_extract_string(ej, '$.total_bases') AS INTEGER) AS total_bases, CAST(json_extract_string(ej, '$.dock_bikes') AS INTEGER) AS dock_bikes, CAST(json_extract_string(ej, '$.free_bases') AS INTEGER) AS free_bases, CAST(json_extract_string(ej, '$.reservations_count') AS INTEGER) AS reservations_count FROM en
