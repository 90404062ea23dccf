-- Per labelled recording: labelled existing frames, disputed frames, labels of missing frames.
WITH labels AS (
  SELECT DISTINCT subject_id, file_name, frame_no, annotator, high_risk, stressed, labelled_at
  FROM frame_labels
), frames AS (
  SELECT file_name, (line_no - 3) // 2500 AS frame_no
  FROM (SELECT DISTINCT file_name, line_no FROM ecg_lines WHERE line_no >= 3)
  GROUP BY file_name, (line_no - 3) // 2500
  HAVING count(*) = 2500
), joined AS (
  SELECT regexp_replace(l.file_name, '^[^/]*/', '') AS recording, l.frame_no, l.high_risk,
         f.frame_no IS NOT NULL AS present
  FROM labels l LEFT JOIN frames f ON f.file_name = l.file_name AND f.frame_no = l.frame_no
), per_frame AS (
  SELECT recording, frame_no, bool_or(present) AS present, count(*) AS n_labels,
         count(*) FILTER (WHERE high_risk) AS n_true,
         count(*) FILTER (WHERE NOT high_risk) AS n_false
  FROM joined GROUP BY recording, frame_no
)
SELECT recording,
       count(*) FILTER (WHERE present) AS labelled_frames,
       count(*) FILTER (WHERE present AND n_true > 0 AND n_false > 0) AS disputed,
       CAST(coalesce(sum(n_labels) FILTER (WHERE NOT present), 0) AS BIGINT) AS orphan_labels
FROM per_frame GROUP BY recording
