"""Training-data preparation: selecting, de-duplicating, mixing, packing and sharding text corpora.

Each module holds one operator with its own interface; ``jobs`` applies them to
whole tables. Nothing outside this subpackage imports it.
"""
