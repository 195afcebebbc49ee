"""DataFrame transformations that can be chained with `DataFrame.transform`.

Most are lazy and only build a query plan. Those that iterate or reuse an intermediate result
compute and checkpoint it eagerly.
"""
