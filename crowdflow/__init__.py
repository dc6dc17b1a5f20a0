"""crowdflow: visitor-flow analytics on Spark.

Gate readers report badge entries and exits per area.  From those events
crowdflow computes live occupancy, windowed traffic, tiered crowding alerts,
stays, moves between areas and the reports built on them, with the same
DataFrame functions serving batch history and Structured Streaming.
"""

__version__ = "0.1.0"
