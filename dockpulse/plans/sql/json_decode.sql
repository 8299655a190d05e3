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
)
SELECT partition, "offset", status FROM s
