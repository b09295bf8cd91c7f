-- Every order with its place among its user's, and the whole days since their first.
numbered_orders AS (
    SELECT *,
           row_number() OVER (PARTITION BY user_id ORDER BY order_number, order_id) AS sequence_no
    FROM order_history
),
timeline AS (
    SELECT *, sum(
        if(sequence_no > 1 AND days_since_prior_order BETWEEN 0 AND 30,
           floor(days_since_prior_order), 0)
    ) OVER (PARTITION BY user_id ORDER BY sequence_no)::BIGINT AS user_day
    FROM numbered_orders
)
