-- The records that get a receipt. Partitions and offsets are left out: the sender chooses them.
SELECT file_id, line_no, 'sessions' AS topic,
    coalesce(full_visitor_id, '') AS full_visitor_id, coalesce(hit_time, '') AS hit_time
FROM (${export_texts})
