"""Preparation of text and vector corpora for training: filtering, de-duplication, tokens, packing, shards."""
