"""Incremental updates that keep stored tables current by processing changes instead of rebuilding.

Every step is safe to interrupt and retry: readers see either all of its changes or none.
"""
