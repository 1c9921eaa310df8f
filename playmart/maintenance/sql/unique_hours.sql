-- uses: dim_time
SELECT DISTINCT * FROM dim_time WHERE start_time IS NOT NULL
