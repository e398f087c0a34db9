WITH seen AS (
    SELECT *, time_bucket(INTERVAL 3 HOUR, load_dttm + INTERVAL 2 HOUR) AS run
    FROM ods_operations
    WHERE user_id IS NOT NULL AND load_dttm <= TIMESTAMP '2021-02-07'
),
refreshes AS (SELECT user_id, max(run) AS last_refresh FROM seen WHERE run >= load_dttm GROUP BY ALL)
SELECT user_id, last_refresh, count(*) AS missed_rows, sum(amount)::DECIMAL(28, 6) AS missed_amount
FROM seen
LEFT JOIN refreshes USING (user_id)
WHERE last_refresh IS NULL OR load_dttm > last_refresh
GROUP BY ALL
