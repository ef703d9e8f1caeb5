WITH p AS (
    SELECT arg_max(customer_id, revision) AS customer_id, TRUE AS shop, arg_max(struct_pack(a := subtotal), revision).a AS amount,
           arg_max(order_date, revision) AS ordered_at
    FROM order_headers GROUP BY order_id
    UNION ALL
    SELECT customer_id, FALSE, amount, ordered_at FROM (SELECT DISTINCT * FROM loyalty_orders)
)
SELECT customer_id, count(*) FILTER (shop) AS shop_orders,
       coalesce(sum(amount) FILTER (shop), 0)::DECIMAL(38, 4) AS shop_amount, count(*) FILTER (NOT shop) AS app_orders,
       coalesce(sum(amount) FILTER (NOT shop), 0)::DECIMAL(38, 4) AS app_amount, max(ordered_at) AS last_order
FROM p GROUP BY customer_id
