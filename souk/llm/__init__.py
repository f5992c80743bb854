"""Preparation of text for training language models: sharding, token counts and token
files, mixing, fingerprints, language and quality models, chat formatting, near-duplicate
and benchmark-leak removal. Nothing else in the library imports this package."""
