WITH lags AS (SELECT *, epoch_us(load_dttm) - epoch_us(operation_date) AS lag FROM ods_operations)
SELECT load_dttm::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (lag IS NULL) AS unknown,
       count(*) FILTER (lag < 0) AS early,
       count(*) FILTER (lag BETWEEN 0 AND 7200000000) AS within_2_hours,
       count(*) FILTER (lag BETWEEN 7200000001 AND 86400000000) AS within_1_day,
       count(*) FILTER (lag > 86400000000) AS later,
       count(*) FILTER (date_trunc('month', operation_date) < date_trunc('month', load_dttm))
           AS earlier_month
FROM lags
GROUP BY ALL
