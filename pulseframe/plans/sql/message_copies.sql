-- One row per message position with the number of delivered copies.
SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp",
       any_value("key") AS "key", any_value("value") AS "value", count(*) AS copies
FROM vital_messages
GROUP BY topic, "partition", "offset"
