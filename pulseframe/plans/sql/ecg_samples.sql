-- One row per distinct ECG sample line: the second field as a finite decimal, else null.
WITH distinct_lines AS (
  SELECT DISTINCT subject_id, file_name, line_no, line FROM ecg_lines WHERE line_no >= 3
), fields AS (
  SELECT subject_id, file_name, line_no,
         CASE WHEN strpos(line, ',') > 0
              THEN regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') END AS field
  FROM distinct_lines
)
SELECT subject_id, file_name, CAST(line_no - 3 AS BIGINT) AS sample_no,
       CASE WHEN regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(field AS DOUBLE))
            THEN TRY_CAST(field AS DOUBLE) END AS value
FROM fields
