"""Preparing text for language-model training: scanning, deduplication, mixing, packing, scoring.

Nothing outside this package imports it. Each module holds one operator and the
query that applies it to a folder of tables. Work that has to outlive a lost
executor is written under the shared checkpoint folder.
"""
