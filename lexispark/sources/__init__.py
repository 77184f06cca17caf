"""Readers and stores: Parquet tables pruned to the needed columns, lexicons and stop lists with a
size-checked broadcast, plain text files as numbered lines, and keyed snapshot tables updated by
atomic latest-wins merges.
"""
