WITH depositors AS (
    SELECT uid, country, sum(amount - 1000) >= 0 AS is_large
    FROM tb_operations
    JOIN tb_logins USING (login)
    JOIN tb_users ON uid = user_uid
    WHERE operation_type = 'deposit' AND length(login) <= 36 AND registration_date IS NOT NULL
    GROUP BY ALL
)
SELECT country, count(*) AS user_count, sum(is_large::INTEGER)::BIGINT AS user_dep_more_1000_count
FROM depositors
GROUP BY country
ORDER BY user_count DESC
