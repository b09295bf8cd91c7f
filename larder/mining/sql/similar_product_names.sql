WITH words AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS size
    FROM (
        SELECT DISTINCT product_id, aisle_id,
               unnest(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+')) AS word
        FROM product_catalog
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       count(*) / (a.size + b.size - count(*)) AS similarity, a.aisle_id = b.aisle_id AS same_aisle
FROM words a JOIN words b ON a.word = b.word AND a.product_id < b.product_id
GROUP BY product_a, product_b, a.size, b.size, same_aisle
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
