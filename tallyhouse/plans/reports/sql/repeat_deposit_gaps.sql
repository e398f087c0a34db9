WITH numbered AS (
    SELECT country, amount, (row_number() OVER in_order)::INTEGER AS dep_number,
           epoch_us(operation_date)
               - epoch_us(coalesce(lag(operation_date) OVER in_order, registration_date)) AS gap
    FROM tb_operations
    JOIN tb_logins USING (login)
    JOIN tb_users ON uid = user_uid
    WHERE operation_type = 'deposit'
    WINDOW in_order AS (PARTITION BY uid ORDER BY operation_date, login)
)
SELECT country, dep_number, count(*) AS user_count, avg(amount) AS avg_amount,
       avg(gap) / 3600e6 AS avg_gap_hours
FROM numbered
WHERE dep_number <= 3
GROUP BY ALL
