SELECT * FROM dim_nature
