SELECT * FROM application_metrics
