"""Lazy DataFrame transformations that define the lakehouse tables and shared inputs for analyses."""
