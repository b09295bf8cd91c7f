WITH $load_text, $silver,
versions AS (
    SELECT * EXCLUDE (delivery_id, original, failed_rules), true AS is_incoming FROM silver_orders
    UNION ALL BY NAME
    SELECT *, false AS is_incoming FROM order_history
),
survivors AS (
    SELECT * EXCLUDE (_source_file, is_incoming) FROM versions
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingestion_timestamp DESC, is_incoming DESC, user_id DESC, eval_set DESC,
                 order_number DESC, order_dow DESC, order_hour_of_day DESC,
                 days_since_prior_order DESC NULLS LAST
    ) = 1
)
SELECT s.*,
       CASE WHEN h.order_id IS NULL THEN 'inserted'
            WHEN s.user_id = h.user_id AND s.eval_set = h.eval_set
                 AND s.order_number = h.order_number AND s.order_dow = h.order_dow
                 AND s.order_hour_of_day = h.order_hour_of_day
                 AND s.days_since_prior_order IS NOT DISTINCT FROM h.days_since_prior_order
                THEN 'unchanged'
            ELSE 'updated' END AS change_type
FROM survivors s LEFT JOIN order_history h ON s.order_id = h.order_id
