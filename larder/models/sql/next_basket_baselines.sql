WITH $split,
strategies(strategy) AS (VALUES ('last_basket'), ('ever_bought'), ('usual_products')),
predictions AS (
    SELECT strategy, user_id, coalesce(list(product_id) FILTER (
        CASE strategy WHEN 'last_basket' THEN orders_since_last = 0
                      WHEN 'usual_products' THEN times_ordered / user_orders >= 0.5
                      ELSE true END
    ), []) AS predicted
    FROM history_pairs JOIN history_users USING (user_id), strategies
    GROUP BY strategy, user_id
),
scored AS (
    SELECT strategy, len(predicted) AS guesses, len(bought) AS truths,
           len(list_intersect(predicted, bought)) AS hits
    FROM (SELECT order_id, user_id, list(product_id) AS bought FROM outcomes GROUP BY ALL)
    JOIN predictions USING (user_id)
)
SELECT strategy, count(hits) AS order_count,
       avg(if(guesses = 0, 0, hits / guesses)) AS mean_precision, avg(hits / truths) AS mean_recall,
       avg(2 * hits / (guesses + truths)) AS mean_f1
FROM strategies LEFT JOIN scored USING (strategy)
GROUP BY ALL
