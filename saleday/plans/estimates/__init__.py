"""Estimates from mergeable, bounded-size sketches, where exact results need a large shuffle."""
