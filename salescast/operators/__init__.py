"""DataFrame transformations, independent of storage paths and file formats.

Operators that take ``keys`` process many series or groups at once; empty ``keys`` treat the whole shop as one group.
Rows with a null key are excluded from all groups.
"""
