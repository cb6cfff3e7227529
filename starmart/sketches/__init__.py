"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""
