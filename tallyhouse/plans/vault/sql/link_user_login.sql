SELECT md5(uid || login)::UUID::VARCHAR AS l_hash_key,
       md5(uid)::UUID::VARCHAR AS user_hash_key,
       md5(login)::UUID::VARCHAR AS login_hash_key,
       TIMESTAMP '2021-02-07' AS load_dttm, 'raw_data.tb_logins' AS source
FROM tb_logins
JOIN tb_users ON uid = user_uid
WHERE length(login) <= 36
