"""chirpflow: conference social-stream analytics on Spark.

Posts about tracked conferences are flattened into events, like clicks are
matched to the post version they refer to, likes are counted in tumbling
windows and ranked into per-conference leaderboards, and the results are
published as message-log records and a dashboard feed.  Every job is a
DataFrame plan that runs the same way on a laptop and on a cluster; the
streaming jobs keep their state in Spark's checkpointed state stores.
"""

__version__ = "0.1.0"
