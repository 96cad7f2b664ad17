-- The latest row of each transaction id.
SELECT *, min(load_date) OVER (PARTITION BY transaction_id) AS first_load_date
FROM raw_transactions WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY load_date DESC, event_time DESC NULLS LAST, quantity DESC NULLS LAST,
        price DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST) = 1
