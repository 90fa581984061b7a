SELECT * FROM fact_observation WHERE observation_timestamp BETWEEN '2024-01-22 00:00:00Z' AND '2024-01-29 00:00:00Z'
