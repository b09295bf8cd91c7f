WITH $stored_silver, $marts
SELECT mart, count(is_valid) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
       invalid_rows = 0 AS passed
FROM unnest(['user_behavior', 'reorder_features', 'product_performance', 'retention_metrics',
             'temporal_volume']) AS names(mart)
LEFT JOIN mart_rows USING (mart)
GROUP BY mart
