"""Analyses implemented as DataFrame transformations, for use with ``DataFrame.transform``."""
