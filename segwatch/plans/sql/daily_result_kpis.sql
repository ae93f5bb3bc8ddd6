-- daily_result_kpis: result over the archived tables, in DuckDB SQL.
WITH replayed AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset",
         timezone('UTC', "timestamp") AS received_at, decode(value) AS v
  FROM result_messages
  WHERE topic IN ('all_vehicles', 'violations', 'traffic_stats')
),
objects AS (
  SELECT *, CASE WHEN json_valid(v) THEN CASE WHEN json_type(v) = 'OBJECT' THEN v END END AS j FROM replayed
),
vehicles AS (
  SELECT partition, "offset", received_at,
         CASE WHEN json_type(j, '$.plate') = 'VARCHAR' THEN json_extract_string(j, '$.plate') END AS plate, CASE WHEN json_type(j, '$.ts_ms_a') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms_a') AS VARCHAR) AS BIGINT) END AS ts_ms_a, CASE WHEN json_type(j, '$.ts_ms_b') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms_b') AS VARCHAR) AS BIGINT) END AS ts_ms_b,
         CASE WHEN json_type(j, '$.avg_speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.avg_speed_kmh') AS DOUBLE) END AS avg_speed_kmh, CASE WHEN json_type(j, '$.violation') = 'BOOLEAN' THEN CAST(json_extract(j, '$.violation') AS BOOLEAN) END AS violation,
         CASE WHEN json_type(j, '$.excess_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.excess_kmh') AS DOUBLE) END AS excess_kmh, CASE WHEN json_type(j, '$.fine_eur') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.fine_eur') AS VARCHAR) AS INTEGER) END AS fine_eur,
         CASE WHEN json_type(j, '$.detected_at') = 'VARCHAR' THEN json_extract_string(j, '$.detected_at') END AS detected_at
  FROM objects WHERE topic = 'all_vehicles' AND (j IS NOT NULL)
),
violation_rows AS (
  SELECT partition, "offset", received_at,
         CASE WHEN json_type(j, '$.plate') = 'VARCHAR' THEN json_extract_string(j, '$.plate') END AS plate, CASE WHEN json_type(j, '$.ts_ms_a') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms_a') AS VARCHAR) AS BIGINT) END AS ts_ms_a, CASE WHEN json_type(j, '$.ts_ms_b') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.ts_ms_b') AS VARCHAR) AS BIGINT) END AS ts_ms_b,
         CASE WHEN json_type(j, '$.avg_speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.avg_speed_kmh') AS DOUBLE) END AS avg_speed_kmh, CASE WHEN json_type(j, '$.excess_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.excess_kmh') AS DOUBLE) END AS excess_kmh,
         CASE WHEN json_type(j, '$.fine_eur') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.fine_eur') AS VARCHAR) AS INTEGER) END AS fine_eur, CASE WHEN json_type(j, '$.detected_at') = 'VARCHAR' THEN json_extract_string(j, '$.detected_at') END AS detected_at
  FROM objects WHERE topic = 'violations' AND (j IS NOT NULL)
),
updates AS (
  SELECT partition, "offset", received_at,
         CASE WHEN json_type(j, '$.window_start') = 'VARCHAR' THEN json_extract_string(j, '$.window_start') END AS window_start, CASE WHEN json_type(j, '$.window_end') = 'VARCHAR' THEN json_extract_string(j, '$.window_end') END AS window_end,
         CASE WHEN json_type(j, '$.vehicles_at_a') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(CAST(json_extract(j, '$.vehicles_at_a') AS VARCHAR) AS BIGINT) END AS vehicles_at_a
  FROM objects WHERE topic = 'traffic_stats' AND (j IS NOT NULL)
)
SELECT CAST(make_timestamp((ts_ms_a // 86400000) * 86400000000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS pairs,
       CAST(count(*) FILTER (WHERE violation) AS BIGINT) AS violations,
       (CAST((sign((greatest(count(*), 1) - (count(*) FILTER (WHERE violation))) * 1000) * ((abs((greatest(count(*), 1) - (count(*) FILTER (WHERE violation))) * 1000) * 2 + (greatest(count(*), 1))) // ((greatest(count(*), 1)) * 2))) AS DOUBLE) / 10.0) AS compliance_pct,
       (CASE WHEN count(*) FILTER (WHERE avg_speed_kmh <> 0) > 0 THEN CAST((sign(CAST(sum(round(avg_speed_kmh * 10)) FILTER (WHERE avg_speed_kmh <> 0) AS BIGINT)) * ((abs(CAST(sum(round(avg_speed_kmh * 10)) FILTER (WHERE avg_speed_kmh <> 0) AS BIGINT)) * 2 + (count(*) FILTER (WHERE avg_speed_kmh <> 0))) // ((count(*) FILTER (WHERE avg_speed_kmh <> 0)) * 2))) AS DOUBLE) / 10.0 ELSE 0.0 END) AS mean_speed_kmh,
       coalesce(max(avg_speed_kmh) FILTER (WHERE avg_speed_kmh <> 0), 0.0) AS max_speed_kmh,
       CAST(coalesce(sum(fine_eur), 0) AS BIGINT) AS fines_eur
FROM vehicles WHERE ts_ms_a IS NOT NULL GROUP BY 1
