"""Graph algorithms on the network of trips between locations.

Fact rows are aggregated to one edge per route in a single pass. The algorithms then iterate over
the edge table with joins, materializing their state in the checkpoint directory to truncate
lineage. Each edge is directed from a ``source`` to a ``target`` node and has a ``weight``.
"""
