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
), ent AS (
  SELECT DISTINCT poll_seq, json_extract_string(ej, '$.name') AS name,
         CAST(json_extract_string(ej, '$.id') AS INTEGER) AS id
  FROM en
), ent2 AS (SELECT * FROM ent WHERE id IS NOT NULL),
u AS (
  SELECT poll_seq, event_time,
         lag(poll_seq) OVER (ORDER BY event_time, poll_seq) AS prev_poll_seq,
         lag(event_time) OVER (ORDER BY event_time, poll_seq) AS prev_event_time
  FROM g WHERE dj IS NOT NULL
)
SELECT u.poll_seq, timezone('UTC', u.event_time) AS event_time, u.prev_poll_seq,
       timezone('UTC', u.prev_event_time) AS last_seen, p.id, p.name AS last_name
FROM u JOIN ent2 p ON p.poll_seq = u.prev_poll_seq
WHERE NOT EXISTS (SELECT 1 FROM ent2 c WHERE c.poll_seq = u.poll_seq AND c.id = p.id)
