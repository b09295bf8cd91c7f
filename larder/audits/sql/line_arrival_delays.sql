WITH delays AS (
    SELECT (floor(epoch(lines._ingestion_timestamp) / 86400)
            - floor(epoch(order_history._ingestion_timestamp) / 86400))::BIGINT AS delay_days,
           count(DISTINCT order_id) AS order_count, count(*) AS line_count
    FROM order_products AS lines JOIN order_history USING (order_id)
    GROUP BY ALL
)
SELECT *, sum(line_count) OVER (ORDER BY delay_days) / sum(line_count) OVER () AS arrived_share
FROM delays
