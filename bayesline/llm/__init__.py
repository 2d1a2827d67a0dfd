"""Preparation of training data for language models: deduplication, filters,
decontamination, source mixing, tokenised output and web archives."""
