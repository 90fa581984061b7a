SELECT station_id, station_name, avg_temperature FROM {{round_decimal}} JOIN {{station_filter}} USING (station_sk)
