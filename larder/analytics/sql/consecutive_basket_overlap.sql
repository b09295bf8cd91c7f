WITH $baskets
SELECT b.order_id, b.user_id, a.order_id AS previous_order_id,
       len(list_intersect(a.products, b.products)) AS kept_products,
       len(b.products) - kept_products AS added_products,
       len(a.products) - kept_products AS dropped_products,
       kept_products / (kept_products + added_products + dropped_products) AS overlap
FROM baskets a JOIN baskets b ON a.user_id = b.user_id AND a.basket_no + 1 = b.basket_no
