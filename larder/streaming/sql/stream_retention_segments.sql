WITH $load_text, $silver,
current_versions AS (
    SELECT * FROM silver_orders
    QUALIFY row_number() OVER (
        PARTITION BY order_id
        ORDER BY _ingestion_timestamp DESC, eval_set = 'prior' DESC, user_id DESC
    ) = 1
)
SELECT user_id, count(*) AS total_orders,
       CASE WHEN count(*) = 1 THEN 'one_and_done' WHEN count(*) <= 4 THEN 'light_repeat'
            WHEN count(*) <= 11 THEN 'regular' ELSE 'power_user' END AS retention_segment
FROM current_versions WHERE eval_set = 'prior'
GROUP BY user_id
