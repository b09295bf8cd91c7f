WITH last_month AS (
    SELECT epoch_us(date_trunc('month', make_timestamp(max(epoch_us(_ingestion_timestamp)))))
               AS starts_at
    FROM (SELECT _ingestion_timestamp FROM order_history
          UNION ALL SELECT _ingestion_timestamp FROM order_products)
),
counted AS (
    SELECT *,
           epoch_us(greatest(o._ingestion_timestamp, l._ingestion_timestamp)) < starts_at AS in_base
    FROM order_history o JOIN order_products l USING (order_id), last_month
    WHERE source_set = 'prior'
)
SELECT user_id, product_id, count(*) AS times_ordered, sum(reordered)::BIGINT AS times_reordered,
       avg(add_to_cart_order) AS avg_cart_position, max(order_number) AS last_order_number,
       avg(reordered) AS reorder_ratio,
       CASE WHEN bool_and(in_base) THEN 'unchanged' WHEN bool_or(in_base) THEN 'updated'
            ELSE 'inserted' END AS change_type
FROM counted
GROUP BY user_id, product_id
