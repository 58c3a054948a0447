"""ludex: Spark jobs for a game-store catalogue and its reviews.

The library turns stored store responses, review pages, video statistics and
image features into typed tables, feature tables, profiles, text statistics
and fitted models.  Every job is a ``DataFrame -> DataFrame`` function or an
MLlib stage; the ``plans`` package wires them to the raw tables.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
