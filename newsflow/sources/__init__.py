"""Readers and writers: the project's tables, the feed, JSON Lines landing,
the year archive and the star-schema catalog tables."""
