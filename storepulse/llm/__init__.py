"""Preparation of training text: language, duplicates, personal data,
scoring, extraction, archiving and mixing of large document tables."""
