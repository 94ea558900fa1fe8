"""Batch and streaming analytics of technology trends in software-repository activity."""

__version__ = "0.1.0"
