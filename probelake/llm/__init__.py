"""Corpus operators for preparing training text: identification, extraction, de-duplication, scans and mixing."""
