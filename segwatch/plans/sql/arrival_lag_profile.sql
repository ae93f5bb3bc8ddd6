-- arrival_lag_profile: result over the archived tables, in DuckDB SQL.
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
lags AS (
  SELECT radar_id, (epoch_us("timestamp") // 1000) - ts_ms AS lag_ms
  FROM dets WHERE event_time IS NOT NULL AND radar_id IN ('A', 'B')
)
SELECT radar_id,
       CASE WHEN lag_ms < 0 THEN 'negative' WHEN lag_ms < 1000 THEN '<1s' WHEN lag_ms < 60000 THEN '<1m'
            WHEN lag_ms < 900000 THEN '<15m' WHEN lag_ms < 3600000 THEN '<1h' WHEN lag_ms < 86400000 THEN '<1d'
            ELSE '>=1d' END AS band,
       CAST(count(*) AS BIGINT) AS messages, CAST(max(lag_ms) AS BIGINT) AS max_lag_ms
FROM lags GROUP BY ALL
