"""Similarity joins between a table of queries and a table of items.

``blocks`` distributes the two tables across tasks, ``cells`` prunes the search space, and
``kernel`` implements the per-task computation. The other modules implement the search algorithms.
Within this package the key columns are ``query_id`` and ``item_id``, and the column names
``cell``, ``cells``, ``reach``, ``shard`` and ``tile`` are reserved.
"""
