WITH o AS (
    SELECT *, lag(ordered_at) OVER (PARTITION BY customer_id ORDER BY ordered_at, loyalty_order_id) AS before
    FROM (SELECT DISTINCT * FROM loyalty_orders)
), s AS (
    SELECT *, count(*) FILTER (ordered_at - before > INTERVAL 336 HOURS)
        OVER (PARTITION BY customer_id ORDER BY ordered_at, loyalty_order_id ROWS UNBOUNDED PRECEDING) AS spree
    FROM o
)
SELECT customer_id, min(ordered_at) AS started_at, max(ordered_at) AS ended_at, count(*) AS orders,
       coalesce(sum(amount), 0)::DECIMAL(38, 4) AS amount
FROM s GROUP BY customer_id, spree
