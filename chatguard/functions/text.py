"""Text expressions used on message text.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space that separates words: space, tab, LF, VT, FF, CR.
# U+00A0, U+0085 and U+200B are not separators.
ASCII_SPACE_CLASS = r"[ \t\n\x0B\f\r]"

# ASCII control characters the scoring model must not see: all but tab, LF
# and CR.
CONTROL_CLASS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"


def strip_control_chars(text: Column) -> Column:
    """Delete ASCII control characters other than tab, LF and CR."""
    return F.regexp_replace(text, CONTROL_CLASS, "")


def normalize_nbsp(text: Column) -> Column:
    """Turn each no-break space (U+00A0) into a plain space."""
    return F.translate(text, "\u00a0", " ")


def clean_text(text: Column) -> Column:
    """Text as sent to the scoring model: control characters removed and
    no-break spaces turned into spaces.  Null stays null; nothing is trimmed."""
    return normalize_nbsp(strip_control_chars(text))


def has_control_chars(text: Column) -> Column:
    """True when :func:`clean_text` would change the text."""
    return text.rlike(r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F\u00A0]")


def is_blank(text: Column) -> Column:
    """Non-empty text made only of ASCII white space."""
    return text.rlike(r"\A" + ASCII_SPACE_CLASS + r"+\z")


def tokens(text: Column) -> Column:
    """Words of a raw text as an array, the way the word counts see them.

    Runs of ASCII white space separate words and punctuation stays attached.
    Leading white space gives one empty first word, trailing white space gives
    none, the empty text gives one empty word, and blank or null text gives no
    words at all.
    """
    trimmed = F.regexp_replace(text, ASCII_SPACE_CLASS + r"+\z", "")
    return (F.when(text.isNull() | is_blank(text), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ASCII_SPACE_CLASS + "+")))
