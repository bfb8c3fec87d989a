"""Operators for weather stations, daily and monthly records, and observations.

Raw records may contain any number of duplicates and are reduced before any shuffle. In the daily
table and downstream, a station has at most one row per date, about 37,000 per century. This bound
makes windows partitioned by station safe and lets subsequent steps share a single shuffle.
"""
