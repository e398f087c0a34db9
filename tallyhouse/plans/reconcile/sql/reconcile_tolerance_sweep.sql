WITH pairs AS (
    SELECT abs(s.amount::DECIMAL(28, 6) - t.amount) AS difference,
           abs(greatest(s.amount, t.amount)::DECIMAL(28, 6) * 1000000)::HUGEINT AS larger
    FROM tb_operations_source s JOIN tb_operations_target t USING (id)
    WHERE s.amount <> t.amount
),
deviations AS (
    SELECT difference,
           (2000000 * (difference * 1000000)::HUGEINT + larger) // nullif(2 * larger, 0)
               AS ten_thousandths
    FROM pairs
)
SELECT (tenths * 0.1)::DECIMAL(2, 1) AS threshold,
       (SELECT count(*) FROM deviations WHERE ten_thousandths < tenths * 1000) AS passed,
       (SELECT count(*) FROM deviations WHERE (ten_thousandths < tenths * 1000) IS NOT TRUE) AS failed,
       (SELECT coalesce(sum(difference), 0) FROM deviations WHERE ten_thousandths < tenths * 1000
       )::DECIMAL(28, 6) AS passed_difference
FROM range(1, 21) AS candidates(tenths)
