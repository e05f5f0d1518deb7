"""Cleaning rules for each feed, and the core entities that all reports build on.

All functions are DataFrame transformations. They assume empty strings have already been converted
to null, which every reader in the library does.
"""
