-- Each distinct message with the enrolled subject of its exact device key.
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "key" FROM vital_messages)
SELECT m.topic, m."partition", m."offset", m."key", s.subject_id,
       CASE WHEN m."key" IS NULL THEN 'no_key'
            WHEN s.subject_id IS NULL THEN 'unknown' ELSE 'known' END AS "match"
FROM m LEFT JOIN subjects s ON m."key" = s.subject_key
