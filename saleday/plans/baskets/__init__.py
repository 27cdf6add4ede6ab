"""Market basket analysis of items sold in the same bundle deal or order."""
