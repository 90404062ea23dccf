-- Enrolled subjects with no ECG message and no ECG upload.
SELECT subject_id, subject_key, enrolled_at FROM subjects s
WHERE NOT EXISTS (SELECT 1 FROM vital_messages m
                  WHERE m.topic = 'ecg-frames' AND m."key" = s.subject_key)
  AND NOT EXISTS (SELECT 1 FROM ecg_lines l WHERE l.subject_id = s.subject_id)
