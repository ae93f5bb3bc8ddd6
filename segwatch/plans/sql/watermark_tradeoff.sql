-- watermark_tradeoff: result over the archived tables, in DuckDB SQL.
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
delays AS (SELECT unnest([1, 5, 15, 30, 60, 240, 1440]) AS delay_minutes),
behind AS (
  SELECT *, max(ts_ms) OVER (PARTITION BY radar_id ORDER BY "timestamp", partition, "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - ts_ms AS behind_ms
  FROM dets WHERE radar_id IN ('A', 'B') AND event_time IS NOT NULL
),
joined AS (
  SELECT greatest(coalesce(e.behind_ms, 0), coalesce(x.behind_ms, 0)) AS behind_ms,
         round(CAST(3.0 AS DOUBLE) / (CAST(x.ts_ms - e.ts_ms AS DOUBLE) / CAST(3600000.0 AS DOUBLE)), 1) AS speed
  FROM behind e JOIN behind x ON e.radar_id = 'A' AND x.radar_id = 'B' AND e.plate = x.plate AND x.ts_ms > e.ts_ms AND x.ts_ms <= e.ts_ms + 1800000
),
pairs AS (
  SELECT behind_ms, speed > 110.0 AS violation, CASE WHEN speed > 110.0 THEN round(speed - 110.0, 1) ELSE 0.0 END AS excess_kmh FROM joined
),
fined AS (
  SELECT behind_ms, violation, CASE WHEN excess_kmh > 50 THEN 1500 WHEN excess_kmh > 40 THEN 400 WHEN excess_kmh > 30 THEN 135 WHEN excess_kmh > 20 THEN 90 WHEN excess_kmh > 0 THEN 68 ELSE 0 END AS fine_eur FROM pairs
),
moments AS (SELECT ts_ms, count(*) AS n FROM behind WHERE radar_id = 'A' GROUP BY ts_ms),
held AS (
  SELECT delay_minutes, max(n) AS most FROM (
    SELECT delay_minutes, sum(n) OVER (PARTITION BY delay_minutes ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND (delay_minutes + 30) * 60000 - 1 FOLLOWING) AS n FROM delays, moments
  ) GROUP BY delay_minutes
)
SELECT CAST(delay_minutes AS INTEGER) AS delay_minutes,
       (SELECT count(*) FROM behind WHERE behind_ms > delay_minutes * 60000) AS late_detections,
       (SELECT count(*) FROM fined WHERE behind_ms > delay_minutes * 60000) AS pairs_at_risk,
       (SELECT count(*) FROM fined WHERE violation AND behind_ms > delay_minutes * 60000) AS violations_at_risk,
       (SELECT CAST(coalesce(sum(fine_eur), 0) AS BIGINT) FROM fined WHERE violation AND behind_ms > delay_minutes * 60000) AS fines_at_risk_eur,
       CAST(coalesce((SELECT most FROM held WHERE held.delay_minutes = delays.delay_minutes), 0) AS BIGINT) AS entries_held
FROM delays
