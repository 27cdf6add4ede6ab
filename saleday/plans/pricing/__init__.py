"""Deal price analysis: price history, discounts, outliers and demand response."""
