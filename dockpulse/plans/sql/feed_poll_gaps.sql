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
), u AS (
  SELECT poll_seq, event_time,
         lag(poll_seq) OVER (ORDER BY event_time, poll_seq) AS prev_poll_seq,
         lag(event_time) OVER (ORDER BY event_time, poll_seq) AS prev_time
  FROM g WHERE dj IS NOT NULL
)
SELECT prev_poll_seq, poll_seq AS next_poll_seq, timezone('UTC', prev_time) AS prev_time, timezone('UTC', event_time) AS next_time,
       (epoch_us(event_time) - epoch_us(prev_time)) / 1000000.0 AS gap_seconds
FROM u WHERE prev_time IS NOT NULL AND epoch_us(event_time) - epoch_us(prev_time) > 120000000
