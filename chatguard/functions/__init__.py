"""Column expressions: text cleaning, tokenising, stop words, time text."""

from chatguard.functions.text import (ASCII_SPACE_CLASS, clean_text, has_control_chars,
                                      is_blank, normalize_nbsp, strip_control_chars,
                                      tokens)

__all__ = ["ASCII_SPACE_CLASS", "clean_text", "has_control_chars", "is_blank",
           "normalize_nbsp", "strip_control_chars", "tokens"]
