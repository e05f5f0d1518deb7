"""Text preprocessing for language model training: filtering, deduplication, redaction and packing.

Operators that add columns preserve all input rows and columns, except that an output column
replaces an input column of the same name. Null text is treated as empty, and invalid UTF-8 bytes
as U+FFFD. Nothing else in the library depends on this package.
"""
