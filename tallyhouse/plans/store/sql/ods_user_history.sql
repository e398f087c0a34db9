SELECT *, (load_dttm >= TIMESTAMP '2021-02-06 22:00:00') IS TRUE AS recent
FROM ods_operations
WHERE user_id IN (SELECT user_id FROM ods_operations
                  WHERE load_dttm >= TIMESTAMP '2021-02-06 22:00:00')
