SELECT md5(uid)::UUID::VARCHAR AS user_hash_key, uid,
       TIMESTAMP '2021-02-07' AS load_dttm, 'raw_data.tb_users' AS source
FROM tb_users
