-- uses: fact_songplays
SELECT * FROM fact_songplays
