-- Cleaning the log as it arrives ends in the same table as cleaning it all at once.
SELECT * FROM silver_ops_events
