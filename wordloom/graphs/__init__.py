"""Iterative graph algorithms over `nodes` (node) and `edges` (src, dst, ...) DataFrames.

Each algorithm runs until its convergence criterion is met. State is checkpointed after every
iteration, so losing an executor costs at most one iteration.
"""
