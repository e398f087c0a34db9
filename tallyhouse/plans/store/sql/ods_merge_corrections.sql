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
    SELECT w.*, if(s.id IS NULL, 'inserted', 'updated') AS action
    FROM winners w LEFT JOIN ods_operations s USING (id)
    WHERE s.id IS NULL OR w.load_dttm > coalesce(s.load_dttm, '-infinity')
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM ods_operations ANTI JOIN applied USING (id)
