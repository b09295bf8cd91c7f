WITH months AS (
    SELECT DISTINCT user_id,
           date_trunc('month', make_timestamp(epoch_us(_ingestion_timestamp)))::DATE AS load_month,
           count(*) OVER (PARTITION BY user_id ORDER BY load_month) AS total_orders
    FROM order_history WHERE eval_set = 'prior'
),
segments AS (
    SELECT *, CASE WHEN total_orders = 1 THEN 'one_and_done'
                   WHEN total_orders <= 4 THEN 'light_repeat'
                   WHEN total_orders <= 11 THEN 'regular' ELSE 'power_user' END AS new_segment
    FROM months
)
SELECT user_id, load_month, total_orders,
       lag(new_segment) OVER (PARTITION BY user_id ORDER BY load_month) AS old_segment, new_segment
FROM segments
QUALIFY old_segment IS DISTINCT FROM new_segment
