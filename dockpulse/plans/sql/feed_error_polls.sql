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
), r AS (
  SELECT poll_seq, timezone('UTC', event_time) AS event_time, code,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN env IS NULL THEN 'bad_envelope'
         WHEN code IS DISTINCT FROM '00' THEN 'error_code'
         WHEN dj IS NULL THEN 'bad_data'
         WHEN json_array_length(dj, '$.stations') = 0 THEN 'empty_list' END AS reason
  FROM g
)
SELECT * FROM r WHERE reason IS NOT NULL
