WITH $items,
sales AS (
    SELECT product_id, coalesce(basket_count, 0) AS basket_count
    FROM product_catalog LEFT JOIN product_counts USING (product_id)
),
ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(basket_count) OVER best_first AS so_far,
           sum(basket_count) OVER () AS total
    FROM sales
    WINDOW best_first AS (ORDER BY basket_count DESC, product_id)
)
SELECT product_id, basket_count, rank_no, so_far / nullif(total, 0) AS cumulative_share,
       CASE WHEN basket_count = 0 THEN 'unsold'
            WHEN 5 * (so_far - basket_count) < 4 * total THEN 'A'
            WHEN 20 * (so_far - basket_count) < 19 * total THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
