"""Operators that prepare text corpora for training language models.

Each module holds one operator; `jobs` applies them to the tables of a folder. Frames of
documents need the columns `doc_id` and `text`; whatever other columns they carry, under
whatever names, is passed through by filters and ignored by reports.
"""
