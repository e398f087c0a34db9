WITH pairs AS (
    SELECT s, t, abs(epoch_us(s.operation_date) - epoch_us(t.operation_date)) AS apart
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
),
breaks AS (
    SELECT s, 'amount' AS field, s.amount IS NULL AS filled_in, t.amount IS NULL AS lost,
           CASE WHEN abs(s.amount::DECIMAL(28, 6) - t.amount) < 0.01 THEN 'rounding'
                WHEN s.amount = -t.amount THEN 'sign_flipped'
                WHEN t.amount = 0 THEN 'zeroed'
                WHEN t.amount IN (SELECT s.amount::DECIMAL(28, 6) * shift
                                  FROM unnest([0.001, 0.01, 0.1, 10, 100, 1000]) AS shifts(shift))
                THEN 'decimal_shift' END AS explanation
    FROM pairs WHERE s.amount IS DISTINCT FROM t.amount
    UNION ALL
    SELECT s, 'operation_date', s.operation_date IS NULL, t.operation_date IS NULL,
           CASE WHEN apart < 1000000 THEN 'precision'
                WHEN apart % 3600000000 = 0 AND apart // 3600000000 <= 14 THEN 'time_zone'
                WHEN apart % 86400000000 = 0 THEN 'whole_days' END
    FROM pairs WHERE s.operation_date IS DISTINCT FROM t.operation_date
    UNION ALL
    SELECT s, 'operation_type', s.operation_type IS NULL, t.operation_type IS NULL,
           if(lower(trim(s.operation_type, ' ')) = lower(trim(t.operation_type, ' ')),
              'case_or_blanks', NULL)
    FROM pairs WHERE s.operation_type IS DISTINCT FROM t.operation_type
    UNION ALL
    SELECT s, 'user_id', s.user_id IS NULL, t.user_id IS NULL,
           if(lower(trim(s.user_id, ' ')) = lower(trim(t.user_id, ' ')), 'case_or_blanks', NULL)
    FROM pairs WHERE s.user_id IS DISTINCT FROM t.user_id
)
SELECT field,
       CASE WHEN lost THEN 'lost' WHEN filled_in THEN 'filled_in'
            ELSE coalesce(explanation, 'other') END AS cause,
       count(*) AS ids, coalesce(sum(abs(s.amount)), 0)::DECIMAL(28, 6) AS gross_amount,
       min(s.operation_date) AS first_operation, max(s.operation_date) AS last_operation
FROM breaks
GROUP BY 1, 2
