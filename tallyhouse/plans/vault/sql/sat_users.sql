SELECT md5(uid)::UUID::VARCHAR AS user_hash_key, registration_date, country,
       'raw_data.tb_users' AS source,
       TIMESTAMP '2021-02-07' AS load_dttm, TIMESTAMP '2021-02-07' AS update_dttm
FROM tb_users
WHERE registration_date IS NOT NULL
