"""Preparation of training text: deduplication, decontamination, filtering and mixing."""
