"""DataFrame transformations that are independent of table storage.

Most are lazy and only build a query plan. Those that reuse an intermediate result, or iterate,
eagerly materialise it in the shared scratch directory.
"""
