-- The records of the files that are landed.
SELECT * EXCLUDE (file_id, is_landed, received_at) FROM file_records WHERE is_landed
