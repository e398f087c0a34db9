WITH offered AS (
    SELECT 'h_users' AS hub, uid AS business_key, TIMESTAMP '2021-02-07' AS load_dttm,
           'raw_data.tb_users' AS source
    FROM tb_users
    UNION ALL
    SELECT 'h_users', uid, TIMESTAMP '2021-02-08', 'landing_users'
    FROM landing_users WHERE uid IS NOT NULL
    UNION ALL
    SELECT 'h_logins', login, TIMESTAMP '2021-02-07', 'raw_data.tb_logins'
    FROM tb_logins WHERE length(login) <= 36
    UNION ALL
    SELECT 'h_logins', login, TIMESTAMP '2021-02-08', 'landing_logins'
    FROM landing_logins WHERE length(login) <= 36
)
SELECT hub, business_key, md5(business_key)::UUID::VARCHAR AS hash_key, load_dttm, source
FROM offered
QUALIFY row_number() OVER (PARTITION BY hub, business_key ORDER BY load_dttm) = 1
