SELECT md5(uid)::UUID::VARCHAR AS user_hash_key, md5(login)::UUID::VARCHAR AS login_hash_key,
       operation_date,
       row_number() OVER (PARTITION BY uid ORDER BY operation_date, md5(login))::INTEGER AS dep_number
FROM tb_operations
JOIN tb_logins USING (login)
JOIN tb_users ON uid = user_uid
WHERE operation_type = 'deposit' AND length(login) <= 36
QUALIFY dep_number <= 3
ORDER BY user_hash_key, dep_number
