"""Buyer analytics: retention of campaign-acquired buyers and audits of new-buyer pricing."""
