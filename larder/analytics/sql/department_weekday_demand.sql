WITH $baskets,
timed AS (
    SELECT department_id, order_dow, order_hour_of_day,
           count(*) OVER (PARTITION BY department_id, order_dow, order_hour_of_day) AS in_slot
    FROM purchases JOIN product_catalog USING (product_id)
    WHERE order_dow BETWEEN 0 AND 6 AND order_hour_of_day BETWEEN 0 AND 23
)
SELECT department_id,
       count(*) FILTER (order_dow = 0) AS dow_0, count(*) FILTER (order_dow = 1) AS dow_1,
       count(*) FILTER (order_dow = 2) AS dow_2, count(*) FILTER (order_dow = 3) AS dow_3,
       count(*) FILTER (order_dow = 4) AS dow_4, count(*) FILTER (order_dow = 5) AS dow_5,
       count(*) FILTER (order_dow = 6) AS dow_6,
       avg((order_dow <= 1)::INT) AS weekend_share,
       first(order_dow ORDER BY in_slot DESC, order_dow, order_hour_of_day) AS peak_dow,
       first(order_hour_of_day ORDER BY in_slot DESC, order_dow, order_hour_of_day) AS peak_hour
FROM timed
GROUP BY department_id
