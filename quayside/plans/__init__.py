"""Warehouse transformations and reports, implemented as DataFrame-to-DataFrame functions."""
