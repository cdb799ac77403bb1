-- A run of the event feed that was stopped and resumed publishes the usual event metrics.
SELECT * FROM event_metrics
