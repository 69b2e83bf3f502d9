"""Prepare a text corpus for training language models: filter, deduplicate, decontaminate, archive, pack and shard.

Nothing else in the library depends on this package.
"""
