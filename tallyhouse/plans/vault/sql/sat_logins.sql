SELECT md5(login)::UUID::VARCHAR AS login_hash_key, account_type,
       'raw_data.tb_logins' AS source,
       TIMESTAMP '2021-02-07' AS load_dttm, TIMESTAMP '2021-02-07' AS update_dttm
FROM tb_logins
WHERE length(login) <= 36
