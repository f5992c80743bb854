"""Cutting text where a tokenizer always cuts it, so that pieces can be looked up.

No token of the supported vocabularies runs from a printing character into a blank or
across a line feed. A text with single spaces and single line feeds as its only blanks is
thus the sum of its pieces: words with the space before them, and line starts.
"""

from __future__ import annotations


def cut(text: str) -> list[str] | None:
    """Pieces of a text, or None where it has to be encoded whole.

    The space before a piece is left out; the first piece of a further line starts with
    its line feed, before which there is no space.
    """
    if "\n\n" in text or "▁" in text or not text.replace("\n", "").isprintable():
        return None
    found = text.replace("\n", " \n").split(" ")
    return None if "" in found or found[0][0] == "\n" else found
