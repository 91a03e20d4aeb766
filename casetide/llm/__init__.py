"""Text preprocessing for language-model training: filter, deduplicate, decontaminate, format, shard and pack.

Nothing else in casetide imports this package. README.md in this folder describes the operators.
"""
