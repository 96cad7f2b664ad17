-- Each return with the customer's latest purchase of the product up to that moment.
WITH facts AS (SELECT DISTINCT * FROM raw_transactions),
returns AS (SELECT *, row_number() OVER () AS return_number FROM facts WHERE quantity < 0)
SELECT r.* EXCLUDE (return_number),
    s.transaction_id AS sale_id, s.event_time AS sale_time, s.price AS sale_price
FROM returns r LEFT JOIN (SELECT * FROM facts WHERE quantity > 0) s
    ON s.customer_id = r.customer_id AND s.product_id = r.product_id AND s.event_time <= r.event_time
QUALIFY row_number() OVER (
    PARTITION BY return_number
    ORDER BY s.event_time DESC, s.price DESC NULLS LAST, s.transaction_id NULLS LAST) = 1
