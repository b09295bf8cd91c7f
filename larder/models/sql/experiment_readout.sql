WITH $split,
users AS (
    SELECT user_id % 2 <> 0 AS is_treated, user_basket_size AS x, count(*) AS y
    FROM outcomes JOIN history_users USING (user_id)
    GROUP BY user_id, x
),
fit AS (
    SELECT avg(x) AS mean_x, if(min(x) = max(x), 0, covar_pop(x, y) / var_pop(x)) AS t FROM users
),
measured(metric, is_treated, amount) AS (
    SELECT 'plain', is_treated, y FROM users
    UNION ALL SELECT 'adjusted', is_treated, y - t * (x - mean_x) FROM users, fit
)
SELECT metric, count(*) FILTER (NOT is_treated) AS control_users,
       count(*) FILTER (is_treated) AS treated_users,
       avg(amount) FILTER (NOT is_treated) AS control_mean,
       avg(amount) FILTER (is_treated) AS treated_mean,
       treated_mean - control_mean AS effect,
       sqrt(var_samp(amount) FILTER (NOT is_treated) / control_users
            + var_samp(amount) FILTER (is_treated) / treated_users) AS std_error
FROM unnest(['plain', 'adjusted']) AS metrics(metric) LEFT JOIN measured USING (metric)
GROUP BY metric
