-- misread_plate_pairs: result over the archived tables, in DuckDB SQL.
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
lone_entries AS (
  SELECT *, translate(trim(plate, ' ' || chr(9) || chr(160)), 'abcdefghijklmnopqrstuvwxyzАВСЕНКМОРТХ' || chr(8209), 'ABCDEFGHIJKLMNOPQRSTUVWXYZABCEHKMOPTX-') AS clean FROM entries e
  WHERE NOT EXISTS (SELECT 1 FROM exits x WHERE x.plate = e.plate AND x.ts_ms_b - e.ts_ms_a > 0 AND x.ts_ms_b - e.ts_ms_a <= 1800000)
),
lone_exits AS (
  SELECT *, translate(trim(plate, ' ' || chr(9) || chr(160)), 'abcdefghijklmnopqrstuvwxyzАВСЕНКМОРТХ' || chr(8209), 'ABCDEFGHIJKLMNOPQRSTUVWXYZABCEHKMOPTX-') AS clean FROM exits x
  WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE x.plate = e.plate AND x.ts_ms_b - e.ts_ms_a > 0 AND x.ts_ms_b - e.ts_ms_a <= 1800000)
),
compared AS (
  SELECT partition_a AS entry_partition, offset_a AS entry_offset, partition_b AS exit_partition, offset_b AS exit_offset,
         e.plate AS plate_a, x.plate AS plate_b, ts_ms_a, ts_ms_b,
         len(list_filter(range(1, length(e.clean) + 1), lambda k: substring(e.clean, k, 1) <> substring(x.clean, k, 1))) AS differing
  FROM lone_entries e JOIN lone_exits x ON ts_ms_b > ts_ms_a AND ts_ms_b <= ts_ms_a + 1800000 AND length(e.clean) = length(x.clean)
  WHERE e.clean <> ''
),
speeds AS (
  SELECT *, round(CAST(3.0 AS DOUBLE) / (CAST(ts_ms_b - ts_ms_a AS DOUBLE) / CAST(3600000.0 AS DOUBLE)), 1) AS avg_speed_kmh FROM compared WHERE differing <= 1
),
excess AS (
  SELECT *, CASE WHEN avg_speed_kmh > 110.0 THEN round(avg_speed_kmh - 110.0, 1) ELSE 0.0 END AS excess_kmh FROM speeds
)
SELECT entry_partition, entry_offset, exit_partition, exit_offset, plate_a, plate_b, ts_ms_a, ts_ms_b, CAST(differing AS INTEGER) AS differing, avg_speed_kmh,
       CAST(CASE WHEN excess_kmh > 50 THEN 1500 WHEN excess_kmh > 40 THEN 400 WHEN excess_kmh > 30 THEN 135
            WHEN excess_kmh > 20 THEN 90 WHEN excess_kmh > 0 THEN 68 ELSE 0 END AS INTEGER) AS fine_eur
FROM excess
