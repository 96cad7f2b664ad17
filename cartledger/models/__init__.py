"""Customer, product and demand models with distributed training and scoring."""
