WITH drawn AS (
    SELECT *, ('0x' || left(md5('delete:' || id), 8))::BIGINT % 1000000 < 10000 AS deleted,
           ('0x' || left(md5('update:' || id), 8))::BIGINT % 1000000 < 10000 AS altered,
           ('0x' || left(md5('factor:' || id), 8))::BIGINT % 1000000 AS factor
    FROM tb_operations_source
),
copied AS (
    SELECT *, if(amount BETWEEN 500 AND 1500, 'trade', operation_type) AS copy_type,
           if(amount BETWEEN 1000 AND 3000, TIMESTAMP '2021-02-07', operation_date) AS copy_date,
           if(amount < 500, round(amount::DECIMAL(24, 6) * factor::DECIMAL(6, 0) * 0.00002, 6),
              amount)::DECIMAL(20, 6) AS copy_amount
    FROM drawn
    WHERE altered AND NOT deleted
)
SELECT id, 'differs' AS outcome, copy_type, copy_date, copy_amount
FROM copied
WHERE copy_type <> operation_type OR copy_date <> operation_date OR copy_amount <> amount
UNION ALL
SELECT id, 'missing', NULL, NULL, NULL FROM drawn WHERE deleted
