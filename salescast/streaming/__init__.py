"""Structured Streaming jobs that incrementally update tables as files arrive.

Orders can arrive months late and still count toward their purchase date, so no watermarks are used and late
data is never dropped. Results do not depend on arrival order, batch sizes or restarts.
"""
