SELECT * FROM dim_ability
