-- Mean and extreme pressures of each sender's usable pressure messages of a UTC day.
WITH m AS (
  SELECT DISTINCT "partition", "offset", "key", "timestamp", TRY_CAST(value AS JSON) AS parsed
  FROM vital_messages WHERE topic = 'bp-frames' AND "key" IS NOT NULL
), elements AS (
  SELECT * EXCLUDE (parsed), unnest(CAST(parsed AS JSON[])) AS element
  FROM m WHERE CASE WHEN parsed IS NOT NULL THEN json_type(parsed) = 'ARRAY' ELSE false END
), frames AS (
  SELECT "partition", "offset", "key", "timestamp",
         max(CAST(element ->> 'DataValueDouble' AS DOUBLE)) AS systolic,
         min(CAST(element ->> 'DataValueDouble' AS DOUBLE)) AS diastolic
  FROM elements GROUP BY ALL
  HAVING bool_and(coalesce(json_type(element -> 'DataValueDouble') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), false))
)
SELECT "key", CAST("timestamp" AS DATE) AS day, count(*) AS frames,
       avg(systolic) AS mean_systolic, avg(diastolic) AS mean_diastolic,
       max(systolic) AS max_systolic, min(diastolic) AS min_diastolic
FROM frames GROUP BY ALL
