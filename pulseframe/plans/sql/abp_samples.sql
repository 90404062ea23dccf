-- Every field of line 2 of each ABP file as one pressure sample; trailing empty fields dropped.
WITH line2 AS (
  SELECT DISTINCT subject_id, file_name, regexp_replace(line, ',+$', '') AS body
  FROM abp_lines WHERE line_no = 2
), fields AS (
  SELECT subject_id, regexp_replace(file_name, '^[^/]*/', '') AS recording,
         unnest(string_split(body, ',')) AS field,
         unnest(range(len(string_split(body, ',')))) AS pos
  FROM line2 WHERE body <> ''
)
SELECT subject_id, recording, CAST(pos AS BIGINT) AS sample_no,
       CASE WHEN regexp_full_match(regexp_replace(field, '^\s+|\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(regexp_replace(field, '^\s+|\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(field, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
FROM fields
