"""transitlake: transit schedule feeds (GTFS) as Spark DataFrames.

Loads many feeds at once, builds the stops point layer and the routes
line layer with merged geometry, measures route networks on the WGS84
ellipsoid and produces per-feed reports and map documents.

Every operator is a plain function from DataFrames to a DataFrame; every
row carries the ``feed_id`` of the feed it belongs to, and ids are only
compared within one feed.
"""

from transitlake.tables import FeedTables, load_tables

__all__ = ["FeedTables", "load_tables"]
