"""Models for planning the next campaign. Each uses only aggregated data or runs on MLlib."""
