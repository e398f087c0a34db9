SELECT md5(login)::UUID::VARCHAR AS login_hash_key, login,
       TIMESTAMP '2021-02-07' AS load_dttm, 'raw_data.tb_logins' AS source
FROM tb_logins
WHERE length(login) <= 36
