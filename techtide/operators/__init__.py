"""Composable DataFrame transformations.

Most are lazy. Those that reuse or iterate over a result eagerly materialize it to scratch storage.
"""
