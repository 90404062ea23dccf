-- Messages captured before some earlier-offset message of their topic partition.
WITH m AS (
  SELECT DISTINCT topic, "partition", "offset", "key", "timestamp" FROM vital_messages
), w AS (
  SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM m
)
SELECT topic, "partition", "offset", "key", "timestamp",
       CAST(epoch_us(earlier) - epoch_us("timestamp") AS BIGINT) AS lateness_us
FROM w WHERE earlier > "timestamp"
