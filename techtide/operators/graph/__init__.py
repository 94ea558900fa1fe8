"""Algorithms on the graph of accounts and the repositories in which they mention technologies.

The iterative algorithms run to convergence with no iteration limit. Each iteration is
checkpointed to shared scratch storage, so losing an executor only affects the current iteration.
"""
