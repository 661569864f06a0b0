"""Revenue, product, customer, browsing and search analytics."""
