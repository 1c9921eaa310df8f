SELECT DISTINCT * FROM log_data
