"""newsflow: a Spark-native engine for news-feed analytics.

It turns raw, paged JSON feed responses into landed article records, resolves
the current version of every article, tags each article with entities,
keywords and a topic from a configurable taxonomy, and builds the curated
table, a year-partitioned archive, an author/site/category star schema and the
trend and source reports on top of it.  Every step is a DataFrame
transformation, so Catalyst plans the work and the cluster does it.
"""

__version__ = "0.1.0"
