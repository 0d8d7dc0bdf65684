-- Without the generated id.
SELECT * EXCLUDE (mode) FROM video_fact_rows WHERE mode = 'bulk'
