"""Operators for GTFS timetables and transit networks.

IDs are unique only within a feed, so ``feed_id`` is part of every key. It is never used as a key
on its own because of data skew: a single feed, agency or route may hold most of the data.
"""
