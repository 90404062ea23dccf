-- Complete 2,500-sample frames of each ECG file, samples in order, with their null count.
WITH samples AS (
  SELECT DISTINCT subject_id, file_name, CAST(line_no - 3 AS BIGINT) AS sample_no,
         CASE WHEN strpos(line, ',') > 0
              THEN regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') END AS field
  FROM ecg_lines WHERE line_no >= 3
), parsed AS (
  SELECT subject_id, file_name, sample_no, sample_no // 2500 AS frame_no,
         CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(field AS DOUBLE))
              THEN TRY_CAST(field AS DOUBLE) END AS value
  FROM samples
)
SELECT subject_id, regexp_replace(file_name, '^[^/]*/', '') AS recording,
       CAST(frame_no AS BIGINT) AS frame_no,
       list(value ORDER BY sample_no) AS samples,
       CAST(count(*) - count(value) AS INTEGER) AS n_null
FROM parsed
GROUP BY subject_id, file_name, frame_no
HAVING count(*) = 2500
