-- Each distinct sale with the first date that delivered it.
SELECT transaction_id, customer_id, product_id, quantity, price, event_time, min(load_date) AS load_date
FROM raw_transactions GROUP BY ALL
