"""Generic, skew-tolerant DataFrame operators with no campaign-specific logic."""
