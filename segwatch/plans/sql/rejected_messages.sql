-- rejected_messages: result over the archived tables, in DuckDB SQL.
WITH msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
  FROM radar_messages
),
txt AS (
  SELECT partition, "offset", "timestamp", v, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM (SELECT partition, "offset", "timestamp", decode(value) AS v FROM msg)
),
decoded AS (
  SELECT partition, "offset", v, j,
         CASE json_type(j, '$.plate') WHEN 'VARCHAR' THEN json_extract_string(j, '$.plate') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.plate') AS VARCHAR) END AS plate,
         CASE json_type(j, '$.radar_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.radar_id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.radar_id') AS VARCHAR) END AS radar_id,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms') AS VARCHAR) AS BIGINT) END AS ts_ms
  FROM txt
),
reasons AS (
  SELECT partition, "offset", v,
         CASE WHEN v IS NULL OR v = '' THEN 'empty'
              WHEN NOT (j IS NOT NULL) THEN 'not_json'
              WHEN plate IS NULL THEN 'no_plate'
              WHEN radar_id IS NULL OR radar_id NOT IN ('A', 'B') THEN 'bad_sensor'
              WHEN ts_ms IS NULL OR ts_ms NOT BETWEEN -62135596800000 AND 253402300799999 THEN 'bad_time'
         END AS reason
  FROM decoded
)
SELECT partition, "offset", reason, v AS value FROM reasons WHERE reason IS NOT NULL
