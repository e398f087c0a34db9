WITH offered AS (
    SELECT user_uid, login, TIMESTAMP '2021-02-07' AS load_dttm, 'raw_data.tb_logins' AS source
    FROM tb_logins
    WHERE user_uid IN (SELECT uid FROM tb_users)
    UNION ALL
    SELECT user_uid, login, TIMESTAMP '2021-02-08', 'landing_logins'
    FROM landing_logins
    WHERE user_uid IN (SELECT uid FROM tb_users UNION SELECT uid FROM landing_users)
)
SELECT md5(user_uid || login)::UUID::VARCHAR AS l_hash_key,
       md5(user_uid)::UUID::VARCHAR AS user_hash_key,
       md5(login)::UUID::VARCHAR AS login_hash_key, load_dttm, source
FROM offered
WHERE length(login) <= 36
QUALIFY row_number() OVER (PARTITION BY user_uid, login ORDER BY load_dttm) = 1
