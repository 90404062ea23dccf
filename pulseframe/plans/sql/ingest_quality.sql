-- Per ECG file: lines, repeated rows, samples, unreadable values, whole frames, matching ABP.
WITH per_line AS (
  SELECT subject_id, file_name, line_no, count(*) AS copies, any_value(line) AS line
  FROM ecg_lines GROUP BY subject_id, file_name, line_no
), flagged AS (
  SELECT *, line_no >= 3 AS is_sample,
         CASE WHEN strpos(line, ',') > 0
              THEN regexp_replace(split_part(line, ',', 2), '^\s+|\s+$', '', 'g') END AS field
  FROM per_line
), per_file AS (
  SELECT subject_id, file_name, count(*) AS lines, sum(copies) - count(*) AS repeated_rows,
         count(*) FILTER (WHERE is_sample) AS samples,
         count(*) FILTER (WHERE is_sample AND NOT coalesce(
             regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(field AS DOUBLE)), false)) AS bad_values,
         bool_or(suffix(line, chr(13))) AS crlf
  FROM flagged GROUP BY subject_id, file_name
), abp AS (
  SELECT regexp_replace(file_name, '^[^/]*/', '') AS recording,
         max(CASE WHEN regexp_replace(line, ',+$', '') = '' THEN 0
                  ELSE len(string_split(regexp_replace(line, ',+$', ''), ',')) END) AS abp_samples
  FROM abp_lines WHERE line_no = 2 GROUP BY 1
)
SELECT p.subject_id, p.file_name, p.lines, CAST(p.repeated_rows AS BIGINT) AS repeated_rows,
       p.samples, p.bad_values, CAST(p.samples // 2500 AS BIGINT) AS complete_frames,
       a.recording IS NOT NULL AS has_abp, CAST(coalesce(a.abp_samples, 0) AS BIGINT) AS abp_samples,
       p.crlf
FROM per_file p LEFT JOIN abp a ON a.recording = regexp_replace(p.file_name, '^[^/]*/', '')
