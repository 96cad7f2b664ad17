-- Transaction ids that arrived with different values.
SELECT transaction_id,
    count(DISTINCT (customer_id, product_id, quantity, price, event_time)) AS versions,
    count(DISTINCT load_date) AS batches,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [price]) > 1, 'price', NULL),
        if(count(DISTINCT [event_time]) > 1, 'event_time', NULL)
    ) AS differing_fields,
    min(quantity * price)::DOUBLE AS min_amount, max(quantity * price)::DOUBLE AS max_amount
FROM raw_transactions WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING versions > 1
