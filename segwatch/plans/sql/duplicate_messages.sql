-- duplicate_messages: result over the archived tables, in DuckDB SQL.
WITH msg AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", "timestamp", value
  FROM radar_messages
)
SELECT decode(value) AS value, CAST(count(*) AS BIGINT) AS copies,
       timezone('UTC', min("timestamp")) AS first_at, timezone('UTC', max("timestamp")) AS last_at
FROM msg WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
