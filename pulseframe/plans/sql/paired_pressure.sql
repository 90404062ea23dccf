-- Every complete ECG frame with the pressure of the ABP frame of the same recording and number.
WITH ecg AS (
  SELECT subject_id, file_name, (line_no - 3) // 2500 AS frame_no
  FROM (SELECT DISTINCT subject_id, file_name, line_no FROM ecg_lines WHERE line_no >= 3)
  GROUP BY subject_id, file_name, (line_no - 3) // 2500
  HAVING count(*) = 2500
), line2 AS (
  SELECT DISTINCT file_name, regexp_replace(line, ',+$', '') AS body
  FROM abp_lines WHERE line_no = 2
), fields AS (
  SELECT regexp_replace(file_name, '^[^/]*/', '') AS recording,
         unnest(string_split(body, ',')) AS field,
         unnest(range(len(string_split(body, ',')))) AS pos
  FROM line2 WHERE body <> ''
), samples AS (
  SELECT recording, pos,
         CASE WHEN regexp_full_match(regexp_replace(field, '^\s+|\s+$', '', 'g'),
                                     '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(regexp_replace(field, '^\s+|\s+$', '', 'g') AS DOUBLE))
              THEN TRY_CAST(regexp_replace(field, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM fields
), bp AS (
  SELECT recording, pos // 625 AS frame_no, max(value) AS systolic, min(value) AS diastolic
  FROM samples GROUP BY recording, pos // 625 HAVING count(*) = 625
)
SELECT e.subject_id, regexp_replace(e.file_name, '^[^/]*/', '') AS recording,
       CAST(e.frame_no AS BIGINT) AS frame_no, b.systolic, b.diastolic,
       b.recording IS NOT NULL AS has_abp
FROM ecg e LEFT JOIN bp b
  ON b.recording = regexp_replace(e.file_name, '^[^/]*/', '') AND b.frame_no = e.frame_no
