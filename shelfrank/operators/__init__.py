"""DataFrame transformations that use the column names defined in :mod:`shelfrank.columns`."""
