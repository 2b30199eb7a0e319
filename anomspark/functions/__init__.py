"""Scalar column functions: rounding, code mapping, binning and derived measures."""
