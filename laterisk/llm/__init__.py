"""Preparation of language-model training data: tokens, copies, filters, mixes, shards, search."""
