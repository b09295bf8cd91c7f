WITH $delivered_files, $delivered_text, $silver, $marts, $outcomes_of_deliveries,
sizes AS (
    SELECT delivery_id,
           count(*) FILTER (mart = 'user_behavior') AS user_behavior_rows,
           count(*) FILTER (mart = 'reorder_features') AS reorder_features_rows,
           count(*) FILTER (mart = 'product_performance') AS product_performance_rows,
           count(*) FILTER (mart = 'retention_metrics') AS retention_metrics_rows,
           count(*) FILTER (mart = 'temporal_volume') AS temporal_volume_rows
    FROM deliveries LEFT JOIN mart_rows USING (delivery_id)
    WHERE outcome = 'complete'
    GROUP BY ALL
)
SELECT * FROM deliveries LEFT JOIN sizes USING (delivery_id)
