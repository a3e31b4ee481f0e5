"""Graph algorithms implemented as iterative joins and aggregations.

Each runs to convergence and checkpoints its state to the shared scratch directory. Adjacency
lists are never collected, so the cost of a high-degree node is linear in its number of edges.
"""
