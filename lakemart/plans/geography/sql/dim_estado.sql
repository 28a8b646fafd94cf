SELECT * FROM dim_estado
