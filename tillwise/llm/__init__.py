"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and storage.

This subpackage uses the library's general helpers. Nothing else in the library depends on it.
"""
