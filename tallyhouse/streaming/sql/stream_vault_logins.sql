SELECT md5(login)::UUID::VARCHAR AS login_hash_key, login,
       first(account_type ORDER BY e.load_dttm DESC, account_type DESC NULLS LAST) AS account_type,
       count(DISTINCT uid) AS linked_users,
       min(e.load_dttm) AS load_dttm, max(e.load_dttm) AS update_dttm
FROM landing_logins e
LEFT JOIN tb_users ON uid = user_uid
WHERE length(login) <= 36 AND e.load_dttm IS NOT NULL AND coalesce(length(account_type), 0) <= 8
GROUP BY login
