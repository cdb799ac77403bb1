-- The runs of absent event numbers between two present ones.
WITH numbers AS (
    SELECT DISTINCT try_cast(event_id[5:] AS BIGINT) AS number
    FROM ops_events
    WHERE regexp_full_match(event_id, 'evt-\d{6,18}')
)
SELECT
    number + 1 AS first_missing,
    lead(number) OVER (ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing_count
FROM numbers
QUALIFY missing_count > 0
