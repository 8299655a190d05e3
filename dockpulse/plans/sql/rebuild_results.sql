WITH t AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN decode(value) END AS txt FROM station_log
), v AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j FROM t
), s AS (
  SELECT *,
    CASE
      WHEN key IS NOT NULL AND octet_length(key) <> 4 THEN 'bad_key'
      WHEN value IS NULL THEN 'null_value'
      WHEN octet_length(value) = 0 THEN 'empty'
      WHEN j IS NULL THEN 'malformed'
      WHEN len(list_filter(json_keys(j), lambda k: k NOT IN ('id', 'latitude', 'longitude', 'name', 'light', 'number', 'address', 'activate', 'no_available', 'total_bases', 'dock_bikes', 'free_bases', 'reservations_count'))) > 0 THEN 'unknown_field'
      WHEN coalesce(json_type(j, '$.latitude'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.longitude'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.name'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.number'), 'NULL') = 'NULL' OR coalesce(json_type(j, '$.address'), 'NULL') = 'NULL' THEN 'missing_field'
      WHEN json_type(j, '$.latitude') <> 'VARCHAR' OR json_type(j, '$.longitude') <> 'VARCHAR' OR json_type(j, '$.name') <> 'VARCHAR' OR json_type(j, '$.number') <> 'VARCHAR' OR json_type(j, '$.address') <> 'VARCHAR' OR (json_type(j, '$.id') IS NOT NULL AND NOT (json_type(j, '$.id') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.id') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.light') IS NOT NULL AND NOT (json_type(j, '$.light') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.light') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.activate') IS NOT NULL AND NOT (json_type(j, '$.activate') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.activate') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.no_available') IS NOT NULL AND NOT (json_type(j, '$.no_available') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.no_available') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.total_bases') IS NOT NULL AND NOT (json_type(j, '$.total_bases') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.total_bases') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.dock_bikes') IS NOT NULL AND NOT (json_type(j, '$.dock_bikes') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.dock_bikes') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.free_bases') IS NOT NULL AND NOT (json_type(j, '$.free_bases') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.free_bases') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) OR (json_type(j, '$.reservations_count') IS NOT NULL AND NOT (json_type(j, '$.reservations_count') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.reservations_count') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) THEN 'bad_type'
      ELSE 'ok' END AS status,
    CASE WHEN octet_length(key) = 4 THEN
  CAST(CAST(('0x' || hex(key)) AS BIGINT) - CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) END AS key_int
  FROM v
), acc AS (
  SELECT partition, "offset", key_int AS key, event_time, coalesce(CAST(json_extract_string(j, '$.id') AS INTEGER), 0) AS id, json_extract_string(j, '$.latitude') AS latitude, json_extract_string(j, '$.longitude') AS longitude, json_extract_string(j, '$.name') AS name, coalesce(CAST(json_extract_string(j, '$.light') AS INTEGER), 0) AS light, json_extract_string(j, '$.number') AS number, json_extract_string(j, '$.address') AS address, coalesce(CAST(json_extract_string(j, '$.activate') AS INTEGER), 0) AS activate, coalesce(CAST(json_extract_string(j, '$.no_available') AS INTEGER), 0) AS no_available, coalesce(CAST(json_extract_string(j, '$.total_bases') AS INTEGER), 0) AS total_bases, coalesce(CAST(json_extract_string(j, '$.dock_bikes') AS INTEGER), 0) AS dock_bikes, coalesce(CAST(json_extract_string(j, '$.free_bases') AS INTEGER), 0) AS free_bases, coalesce(CAST(json_extract_string(j, '$.reservations_count') AS INTEGER), 0) AS reservations_count
  FROM (SELECT *, timezone('UTC', timestamp) AS event_time FROM s WHERE status = 'ok')
), p AS (
  SELECT *, (CASE WHEN total_bases = 0 THEN (dock_bikes * 100.0::DOUBLE)::DOUBLE * 'Infinity'::DOUBLE ELSE (dock_bikes * 100.0::DOUBLE)::DOUBLE / total_bases END) AS pct FROM acc
), r AS (
  SELECT *, row_number() OVER (
           PARTITION BY key
           ORDER BY CASE WHEN np = 1 THEN "offset" END DESC NULLS LAST,
                    event_time DESC, partition DESC, "offset" DESC) AS rn
  FROM (SELECT *, count(DISTINCT partition) OVER (PARTITION BY key) AS np FROM p WHERE key IS NOT NULL)
), n AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY event_time DESC, partition DESC, "offset" DESC) AS rn FROM p
), d AS (
  SELECT *, epoch_us(event_time) // 3600000000 AS hour,
         lag(dock_bikes) OVER (PARTITION BY key, epoch_us(event_time) // 3600000000 ORDER BY partition, "offset") AS prev
  FROM p WHERE key IS NOT NULL
), u AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR prev = -1 THEN 0 ELSE abs(dock_bikes - prev) END)
              OVER (PARTITION BY key, hour ORDER BY partition, "offset") AS moved FROM d
)
SELECT 'stations' AS result, partition, "offset", key, name, NULL::DOUBLE AS value FROM r WHERE rn = 1
UNION ALL SELECT 'availability', partition, "offset", key, name, pct FROM r WHERE rn = 1
UNION ALL SELECT 'by_name', partition, "offset", key, name, NULL FROM n WHERE rn = 1
UNION ALL SELECT 'alerts', partition, "offset", key, name, pct FROM p WHERE key IS NOT NULL AND pct < 10
UNION ALL SELECT 'turnover', partition, "offset", key, name, (CASE WHEN total_bases = 0 THEN (moved)::DOUBLE * 'Infinity'::DOUBLE ELSE (moved)::DOUBLE / total_bases END) * 100.0 FROM u
