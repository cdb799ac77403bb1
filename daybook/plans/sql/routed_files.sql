-- The delivered files whose name gives a source, and whether each is the one that is landed.
SELECT
    *,
    row_number() OVER (
        PARTITION BY source, run_date, site_id ORDER BY received_at DESC, file_id DESC) = 1
        AS is_landed
FROM feed_files JOIN feed_catalog USING (file_name)
