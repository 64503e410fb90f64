"""Relational operators over records, history, commands and change sets."""
