"""Preparation of text corpora for training language models."""
