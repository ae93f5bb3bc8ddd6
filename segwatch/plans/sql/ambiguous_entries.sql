-- ambiguous_entries: result over the archived tables, in DuckDB SQL.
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
entries AS (
  SELECT partition AS partition_a, "offset" AS offset_a, plate, ts_ms AS ts_ms_a
  FROM dets WHERE radar_id = 'A' AND event_time IS NOT NULL
),
exits AS (
  SELECT partition AS partition_b, "offset" AS offset_b, plate, ts_ms AS ts_ms_b
  FROM dets WHERE radar_id = 'B' AND event_time IS NOT NULL
),
joined AS (
  SELECT e.plate, e.ts_ms_a, x.ts_ms_b, e.partition_a, e.offset_a, x.partition_b, x.offset_b
  FROM entries e JOIN exits x
    ON e.plate = x.plate AND x.ts_ms_b - e.ts_ms_a > 0 AND x.ts_ms_b - e.ts_ms_a <= 1800000
),
speeds AS (
  SELECT *, round(CAST(3.0 AS DOUBLE) / (CAST(ts_ms_b - ts_ms_a AS DOUBLE) / CAST(3600000.0 AS DOUBLE)), 1) AS avg_speed_kmh FROM joined
),
flagged AS (
  SELECT *, avg_speed_kmh > 110.0 AS violation,
         CASE WHEN avg_speed_kmh > 110.0 THEN round(avg_speed_kmh - 110.0, 1) ELSE 0.0 END AS excess_kmh
  FROM speeds
),
pairs AS (
  SELECT plate, ts_ms_a, ts_ms_b, avg_speed_kmh, violation, excess_kmh,
         CAST(CASE WHEN excess_kmh > 50 THEN 1500 WHEN excess_kmh > 40 THEN 400 WHEN excess_kmh > 30 THEN 135
              WHEN excess_kmh > 20 THEN 90 WHEN excess_kmh > 0 THEN 68 ELSE 0 END AS INTEGER) AS fine_eur,
         (strftime(make_timestamp((ts_ms_a) * 1000), '%Y-%m-%d %H:%M:%S') || CASE WHEN (((ts_ms_a) % 1000) + 1000) % 1000 <> 0 THEN '.' || rtrim(lpad(CAST((((ts_ms_a) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0') ELSE '' END) AS detected_at,
         partition_a, offset_a, partition_b, offset_b
  FROM flagged
)
SELECT partition_a AS partition, offset_a AS "offset", plate, ts_ms_a, CAST(count(*) AS BIGINT) AS exits,
       CAST(sum(fine_eur) AS BIGINT) AS fines_eur
FROM pairs GROUP BY partition_a, offset_a, plate, ts_ms_a HAVING count(*) >= 2
