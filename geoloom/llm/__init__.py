"""Text corpus preparation for language-model training: extract, filter, deduplicate, mix, encode.

Operators that decode text replace invalid UTF-8 bytes with U+FFFD.
"""
