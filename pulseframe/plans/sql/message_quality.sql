-- Copies, lateness and faults of the messages of every topic partition.
WITH m AS (
  SELECT topic, "partition", "offset", "key", "timestamp", TRY_CAST(value AS JSON) AS parsed, count(*) AS copies
  FROM vital_messages GROUP BY topic, "partition", "offset", "key", "timestamp", value
), sized AS (
  SELECT *, CASE WHEN parsed IS NOT NULL THEN
              CASE WHEN json_type(parsed) = 'ARRAY' THEN json_array_length(parsed) END END AS n,
         coalesce(max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > "timestamp", false) AS late,
         CASE topic WHEN 'ecg-frames' THEN 2500 ELSE 625 END AS nominal
  FROM m
), elements AS (
  SELECT topic, "partition", "offset", unnest(CAST(parsed AS JSON[])) AS element FROM sized WHERE n > 0
), sound AS (
  SELECT topic, "partition", "offset" FROM elements GROUP BY ALL
  HAVING bool_and(coalesce(json_type(element -> 'DataValueDouble') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false))
)
SELECT topic, "partition", CAST(sum(copies) AS BIGINT) AS rows, count(*) AS messages,
       CAST(sum(copies - 1) AS BIGINT) AS redelivered, count(*) FILTER (late) AS late,
       count(*) FILTER (sound.topic IS NULL) AS malformed, count(*) FILTER ("key" IS NULL) AS null_key,
       count(*) FILTER (n < nominal) AS short, count(*) FILTER (n > nominal) AS long,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM sized LEFT JOIN sound USING (topic, "partition", "offset") GROUP BY topic, "partition"
