SELECT * FROM dim_creature
