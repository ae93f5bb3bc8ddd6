-- daily_peak_windows: result over the archived tables, in DuckDB SQL.
WITH msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
  FROM radar_messages
),
txt AS (
  SELECT partition, "offset", "timestamp", v, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM (SELECT partition, "offset", "timestamp", decode(value) AS v FROM msg)
),
decoded AS (
  SELECT partition, "offset", "timestamp",
         CASE json_type(j, '$.plate') WHEN 'VARCHAR' THEN json_extract_string(j, '$.plate') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.plate') AS VARCHAR) END AS plate,
         CASE json_type(j, '$.radar_id') WHEN 'VARCHAR' THEN json_extract_string(j, '$.radar_id') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$.radar_id') AS VARCHAR) END AS radar_id,
         CASE WHEN json_type(j, '$.ts_ms') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms') AS VARCHAR) AS BIGINT) END AS ts_ms
  FROM txt
  WHERE (j IS NOT NULL)
),
dets AS (
  SELECT partition, "offset", "timestamp", plate, radar_id, ts_ms,
         CASE WHEN ts_ms BETWEEN -62135596800000 AND 253402300799999 THEN make_timestamp(ts_ms * 1000) END AS event_time
  FROM decoded
  WHERE plate IS NOT NULL
),
wins AS (
  SELECT (ts_ms // 30000) * 30000 AS start_ms, CAST(count(*) AS BIGINT) AS vehicles_at_a
  FROM dets WHERE radar_id = 'A' AND event_time IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT CAST(make_timestamp((start_ms // 86400000) * 86400000000) AS DATE) AS day, start_ms, vehicles_at_a,
         row_number() OVER (PARTITION BY CAST(make_timestamp((start_ms // 86400000) * 86400000000) AS DATE) ORDER BY vehicles_at_a DESC, start_ms ASC) AS pos
  FROM wins
)
SELECT day, (strftime(make_timestamp((max(start_ms) FILTER (WHERE pos = 1)) * 1000), '%Y-%m-%d %H:%M:%S') || CASE WHEN (((max(start_ms) FILTER (WHERE pos = 1)) % 1000) + 1000) % 1000 <> 0 THEN '.' || rtrim(lpad(CAST((((max(start_ms) FILTER (WHERE pos = 1)) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0') ELSE '' END) AS peak_window_start,
       max(vehicles_at_a) AS peak_vehicles, CAST(count(*) AS BIGINT) AS windows,
       CAST(sum(vehicles_at_a) AS BIGINT) AS entries
FROM ranked GROUP BY day
