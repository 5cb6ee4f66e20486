"""Readers for topics, text files, databases, caller records and change feeds."""
