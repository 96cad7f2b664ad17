-- The raw rows of the newest batch.
SELECT * FROM raw_transactions WHERE load_date = (SELECT max(load_date) FROM raw_transactions)
