"""Text corpus preparation for language-model training: archiving, filtering, repair, deduplication and packing.

Nothing else in the library depends on this subpackage.
"""
