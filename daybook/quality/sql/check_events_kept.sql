-- Whether silver holds every id of bronze exactly once.
WITH in_bronze AS (SELECT DISTINCT event_id FROM bronze_ops_events),
in_silver AS (SELECT DISTINCT event_id FROM silver_ops_events),
counts AS (
    SELECT
        (SELECT count(*) FROM bronze_ops_events) AS bronze_rows,
        (SELECT count(*) FROM in_bronze) AS bronze_ids,
        (SELECT count(*) FROM silver_ops_events) AS silver_rows,
        (SELECT count(*) FROM in_silver) AS silver_ids,
        (SELECT count(*) FROM (FROM in_bronze EXCEPT FROM in_silver)) AS lost_ids
)
SELECT
    *,
    silver_rows = silver_ids AS ids_unique,
    lost_ids = 0 AND silver_rows = bronze_ids AS none_lost,
    silver_rows < bronze_rows AS repeats_removed
FROM counts
