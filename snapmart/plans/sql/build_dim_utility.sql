SELECT * FROM dim_utility
