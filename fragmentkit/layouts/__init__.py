"""Tables stored as numbered fragments, using range or round-robin partitioning.

A fragment is a persistent subset of a table, stored in its own directory. Unlike a Spark partition, it can be
read and written by any number of tasks in parallel, so it has no size limit.
"""
