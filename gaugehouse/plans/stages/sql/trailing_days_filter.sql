SELECT * FROM fact_observation WHERE observation_timestamp >= '2024-01-24 00:00:00Z'
