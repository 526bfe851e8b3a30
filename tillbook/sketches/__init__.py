"""Approximate aggregations with mergeable, bounded-size sketches, where exact ones cost too much."""
