SELECT * EXCLUDE (mode) FROM stitched_video_days WHERE mode = 'bulk'
