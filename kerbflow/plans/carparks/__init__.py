"""Analyses of the long-term store, all based on each car park's hourly peaks.

There is at most one peak per car park and hour, so the length of a car park's series is bounded
by its time range, regardless of how many records it sends.
"""
