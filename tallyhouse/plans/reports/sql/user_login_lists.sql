SELECT user_uid, account_type, count(*) AS login_count,
       list(login ORDER BY login)[1:5] AS first_logins
FROM tb_logins
WHERE user_uid IS NOT NULL
GROUP BY ALL
