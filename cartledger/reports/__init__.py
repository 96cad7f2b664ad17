"""Read-only reports on sales, products, customers and baskets."""
