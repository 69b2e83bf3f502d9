"""DataFrame-to-DataFrame transformations. None of them reads or writes a caller-supplied path.

Most are lazy and only build a query plan. Those that need a materialised intermediate result, a
table's size or its hot keys compute that part eagerly.
"""
