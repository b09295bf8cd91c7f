WITH $timeline
SELECT order_id, user_id, sequence_no::INT AS sequence_no, user_day,
       sequence_no - count(*) OVER (
           PARTITION BY user_id ORDER BY user_day
           RANGE BETWEEN UNBOUNDED PRECEDING AND 30 PRECEDING
       ) AS orders_last_30_days,
       (1 + count(*) FILTER (sequence_no > 1 AND days_since_prior_order = 30)
                OVER (PARTITION BY user_id ORDER BY sequence_no))::INT AS spell_no
FROM timeline
