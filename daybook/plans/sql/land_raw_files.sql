-- What the raw area holds for each source, run and site.
SELECT source, run_date, site_id, file_id, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM routed_files
WHERE is_landed
