WITH $load_text, $silver,
counts AS (
    SELECT to_timestamp((floor(epoch(_ingestion_timestamp) / 21600) - back) * 21600)
               AS period_start,
           product_id, count(*) AS line_count
    FROM silver_lines, range(4) AS steps(back)
    WHERE source_set = 'prior'
    GROUP BY ALL
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY line_count DESC, product_id)::INT
           AS rank_no,
       product_id, line_count
FROM counts
QUALIFY rank_no <= 10
