SELECT station_sk, last_observation_at AS old_mark, newest_fact_at AS new_mark,
       CASE WHEN old_mark IS NOT DISTINCT FROM new_mark THEN 'ok'
            WHEN fact_rows > 0 AND (old_mark IS NULL OR old_mark < new_mark) THEN 'behind' ELSE 'ahead' END AS state
FROM {{table_scan}}
