"""dockpulse: Spark-native analytics for docked bike-share station feeds.

Station snapshots (from landed feed responses, a keyed message log or a stored
history) are turned into current views by id and by name, availability and
low-capacity alerts, and hourly turnover, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
