"""DataFrame transformations shared by the batch and streaming jobs.

The registries grow with the network, so joins on them use no broadcast hints. Spark broadcasts a
side whose measured size is below its threshold, and otherwise shuffles and splits skewed keys.
"""
