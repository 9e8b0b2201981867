"""Structured Streaming jobs over the sensor feed.

Results match those of a batch job over all data received so far. A reading can arrive arbitrarily late,
as can an earlier export of it that supersedes the one already processed. A watermark would drop
both, so these jobs keep their state in tables instead and support retractions.
"""
