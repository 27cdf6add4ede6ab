"""Campaign performance by item, category, shop and hour."""
