"""DataFrame transformations, independent of input and output paths.

Most are lazy and only build a plan. Those that need an intermediate result compute it eagerly.
"""
