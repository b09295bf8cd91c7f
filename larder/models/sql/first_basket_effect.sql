WITH $baskets,
first_departments AS (
    SELECT DISTINCT user_id, department_id, true AS is_treated
    FROM purchases JOIN product_catalog USING (product_id) WHERE basket_no = 1
),
strata AS (
    SELECT department_id, least(len(products) // 5, 2) AS band, order_dow IN (0, 1) AS is_weekend,
           count(*) AS everyone, count(is_treated) AS treated,
           avg((user_baskets >= 5)::INT) FILTER (is_treated) AS treated_mean,
           avg((user_baskets >= 5)::INT) FILTER (is_treated IS NULL) AS control_mean
    FROM (SELECT * FROM baskets, (SELECT DISTINCT department_id FROM product_catalog))
    LEFT JOIN first_departments USING (user_id, department_id)
    WHERE basket_no = 1
    GROUP BY ALL
)
SELECT department_id, sum(treated)::BIGINT AS treated_users,
       sum(everyone - treated)::BIGINT AS control_users,
       sum(treated_mean * everyone) / sum(everyone) AS treated_rate,
       sum(control_mean * everyone) / sum(everyone) AS control_rate,
       treated_rate - control_rate AS effect
FROM strata WHERE treated BETWEEN 1 AND everyone - 1
GROUP BY department_id
