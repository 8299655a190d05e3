SELECT partition, "offset", CASE WHEN octet_length(key) = 4 THEN
  CAST(CAST(('0x' || hex(key)) AS BIGINT) - CASE WHEN CAST(('0x' || hex(key)) AS BIGINT) >= 2147483648 THEN 4294967296 ELSE 0 END AS INTEGER) END AS key_int, key IS NULL OR octet_length(key) = 4 AS key_ok FROM station_log
