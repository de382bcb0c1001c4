"""Operators for preparing training text: encoding, language, duplicates, search, scoring, packing."""
