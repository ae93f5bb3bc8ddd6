-- result_audit: result over the archived tables, in DuckDB SQL.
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
),
expect AS (
  SELECT *, CASE WHEN ts_ms_b - ts_ms_a > 0 AND ts_ms_b - ts_ms_a <= 1800000 THEN round(CAST(3.0 AS DOUBLE) / (CAST(ts_ms_b - ts_ms_a AS DOUBLE) / CAST(3600000.0 AS DOUBLE)), 1) END AS e_speed FROM vehicles
),
expect2 AS (
  SELECT *, e_speed > 110.0 AS e_violation,
         CASE WHEN e_speed > 110.0 THEN round(e_speed - 110.0, 1) WHEN e_speed IS NOT NULL THEN 0.0 END AS e_excess
  FROM expect
),
expect3 AS (
  SELECT *, CAST(CASE WHEN e_excess > 50 THEN 1500 WHEN e_excess > 40 THEN 400 WHEN e_excess > 30 THEN 135
                      WHEN e_excess > 20 THEN 90 WHEN e_excess > 0 THEN 68 WHEN e_excess IS NOT NULL THEN 0 END AS INTEGER) AS e_fine,
         CASE WHEN e_speed IS NOT NULL THEN (strftime(make_timestamp((ts_ms_a) * 1000), '%Y-%m-%d %H:%M:%S') || CASE WHEN (((ts_ms_a) % 1000) + 1000) % 1000 <> 0 THEN '.' || rtrim(lpad(CAST((((ts_ms_a) % 1000) + 1000) % 1000 AS VARCHAR), 3, '0'), '0') ELSE '' END) END AS e_detected_at
  FROM expect2
)
SELECT partition, "offset", e_speed AS expected_speed_kmh, e_violation AS expected_violation,
       e_excess AS expected_excess_kmh, e_fine AS expected_fine_eur, e_detected_at AS expected_detected_at,
       coalesce(e_speed = avg_speed_kmh AND e_violation = violation AND e_excess = excess_kmh
                AND e_fine = fine_eur AND e_detected_at = detected_at, false) AS consistent
FROM expect3
