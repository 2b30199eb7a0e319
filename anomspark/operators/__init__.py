"""Detectors and transformations: DataFrame in, DataFrame out."""
