WITH o AS (
    SELECT *, sum(coalesce(amount, 0)) OVER (PARTITION BY customer_id ORDER BY ordered_at, loyalty_order_id
                                             ROWS UNBOUNDED PRECEDING) AS total
    FROM (SELECT DISTINCT * FROM loyalty_orders)
), r AS (
    SELECT *, greatest(floor(max(total) OVER (PARTITION BY customer_id ORDER BY ordered_at, loyalty_order_id
                                              ROWS UNBOUNDED PRECEDING) / 500), 0)::BIGINT AS reached
    FROM o
), s AS (
    SELECT *, lag(reached, 1, 0) OVER (PARTITION BY customer_id ORDER BY ordered_at, loyalty_order_id) AS before FROM r
)
SELECT customer_id, unnest(range(before + 1, reached + 1)) AS reward, loyalty_order_id, ordered_at AS reached_at
FROM s WHERE reached > before
