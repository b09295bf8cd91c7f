WITH $baskets,
shares AS (
    SELECT user_id, department_id, count(*) AS n,
           count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS p
    FROM purchases JOIN product_catalog USING (product_id)
    GROUP BY user_id, department_id
)
SELECT user_id, sum(n)::BIGINT AS purchase_count, count(*) AS department_count,
       first(department_id ORDER BY n DESC, department_id) AS top_department_id,
       max(p) AS top_share, sum(-p * ln(p)) AS entropy
FROM shares
GROUP BY user_id
