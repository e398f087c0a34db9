WITH valid AS (
    SELECT * REPLACE (lower(id) AS id, lower(user_id) AS user_id)
    FROM landing_ledger
    WHERE id SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
      AND coalesce(user_id, id) SIMILAR TO '(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}'
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY load_dttm DESC NULLS LAST, amount DESC NULLS LAST, operation_date DESC NULLS LAST,
                 operation_type DESC NULLS LAST, user_id DESC NULLS LAST) = 1
),
applied AS (
    SELECT w.*, s.user_id AS former_user
    FROM winners w LEFT JOIN ods_operations s USING (id)
    WHERE s.id IS NULL OR w.load_dttm > coalesce(s.load_dttm, '-infinity')
),
store AS (
    SELECT * EXCLUDE (former_user) FROM applied
    UNION ALL
    SELECT * FROM ods_operations ANTI JOIN applied USING (id)
)
SELECT user_id, date_trunc(type, operation_date)::DATE AS operation_date, type,
       sum(amount)::DECIMAL(28, 6) AS total_amount,
       if(user_id IN (SELECT unnest([user_id, former_user]) FROM applied),
          TIMESTAMP '2021-02-08', TIMESTAMP '2021-02-07') AS update_dttm
FROM (SELECT *, unnest(['DAY', 'MONTH']) AS type FROM store)
WHERE user_id IS NOT NULL
GROUP BY 1, 2, 3
