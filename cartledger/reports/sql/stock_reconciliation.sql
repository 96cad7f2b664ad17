-- Counts that differ from the count before, plus receipts and minus sales since.
WITH sales AS (SELECT DISTINCT * EXCLUDE (load_date) FROM raw_transactions WHERE quantity > 0),
counts AS (
    SELECT product_id, stock_date, min(on_hand) AS on_hand,
        lag(stock_date) OVER by_date AS previous_date, lag(min(on_hand)) OVER by_date AS previous
    FROM stock_levels WHERE product_id IS NOT NULL AND on_hand IS NOT NULL
    GROUP BY product_id, stock_date
    WINDOW by_date AS (PARTITION BY product_id ORDER BY stock_date)
),
flows AS (
    SELECT *,
        (
            SELECT coalesce(sum(quantity), 0) FROM purchase_orders o
            WHERE o.product_id = c.product_id AND quantity > 0
                AND received_on > previous_date AND received_on <= stock_date
        )::BIGINT AS received_units,
        (
            SELECT coalesce(sum(quantity), 0) FROM sales s
            WHERE s.product_id = c.product_id
                AND event_time::DATE > previous_date AND event_time::DATE <= stock_date
        )::BIGINT AS sold_units
    FROM counts c
)
SELECT product_id, stock_date, previous_date, received_units, sold_units,
    previous + received_units - sold_units AS expected_units, on_hand,
    on_hand - expected_units AS difference
FROM flows WHERE difference <> 0
