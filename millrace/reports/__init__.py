"""The analytical reports.

Every report is a function of a session and a source: the folder of the raw exports, or an opened
warehouse. On raw exports an id counts once, by its first exported row. Throughout:

- Text is compared exactly, and a missing amount counts as 0.
- Decimal figures are exact until they are rounded once, half away from zero.
- Trends compare a period with the nearest one that has data; empty periods are not filled in.
- Facts are summed per key before they meet a dimension, so a busy key cannot skew a join.
- Rows come in no particular order. ``catalog`` says how each report is sorted for reading.
"""
