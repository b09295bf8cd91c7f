WITH counted AS (
    SELECT order_id, user_id, eval_set, order_number,
           count(*) FILTER (source_set = 'prior') AS prior_lines,
           count(*) FILTER (source_set = 'train') AS train_lines
    FROM order_history LEFT JOIN order_products USING (order_id)
    WHERE eval_set IN ('prior', 'train', 'test')
    GROUP BY ALL
),
judged AS (
    SELECT * EXCLUDE (order_number),
           CASE WHEN eval_set = 'test' AND prior_lines + train_lines > 0 THEN 'test_has_lines'
                WHEN eval_set = 'prior' AND train_lines > 0 THEN 'wrong_source'
                WHEN eval_set = 'train' AND prior_lines > 0 THEN 'wrong_source'
                WHEN eval_set = 'prior' AND EXISTS (
                    FROM counted target
                    WHERE target.user_id = o.user_id AND target.eval_set <> 'prior'
                      AND target.order_number <= o.order_number
                ) THEN 'history_after_target'
                WHEN eval_set <> 'test' AND prior_lines + train_lines = 0 THEN 'no_lines'
           END AS problem
    FROM counted o
)
SELECT * FROM judged WHERE problem IS NOT NULL
