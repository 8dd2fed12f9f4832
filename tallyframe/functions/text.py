"""Tokenizers and word expressions, all built from JVM-side functions.

Four tokenizer profiles exist because the jobs that use them define a word
differently; they are not interchangeable:

* ``letters``  split on space, tab, LF, CR, FF; delete every non-ASCII-letter;
  lower-case (numeronyms, book tokens).
* ``no_punct`` lower-case (full Unicode); delete ASCII punctuation and
  digits; split on space, CR and LF only (word lengths).
* ``message``  lower-case; delete all but ASCII letters and ASCII whitespace;
  split on whitespace runs (post words).
* ``title``    lower-case; split on the space character; punctuation kept
  (catalogue title words).

Each function returns an ``array<string>`` column without empty items, so a
caller explodes it (or ``posexplode`` for positions) in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of the ``letters`` profile: space, tab, line feed, carriage
# return and form feed.
LETTER_SEPARATORS = " \t\n\r\f"
# ASCII whitespace as Java's \s defines it: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = " \t\n\x0b\f\r"
# ASCII punctuation (Java's \p{Punct}) plus the ten ASCII digits.
ASCII_PUNCT_AND_DIGITS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~0-9]"""

PROFILES = ("letters", "no_punct", "message", "title")


def _non_empty(arr: Column) -> Column:
    return F.filter(arr, lambda w: w != F.lit(""))


def letters_words(text: Column) -> Column:
    """Lower-case ASCII words: split on space/tab/LF/CR/FF, keep only A-Z/a-z."""
    kept = F.regexp_replace(text, "[^A-Za-z" + LETTER_SEPARATORS + "]", "")
    return _non_empty(F.split(F.lower(kept), "[" + LETTER_SEPARATORS + "]+"))


def no_punct_words(text: Column) -> Column:
    """Words for length statistics: Unicode lower-case, ASCII punctuation and
    digits deleted, split on space, CR and LF (a tab stays inside a word)."""
    kept = F.regexp_replace(F.lower(text), ASCII_PUNCT_AND_DIGITS, "")
    return _non_empty(F.split(kept, "[ \r\n]"))


def message_words(text: Column) -> Column:
    """Post words: lower-case, keep ASCII letters and whitespace, split on
    whitespace runs. A null text gives a null array, hence no words."""
    kept = F.regexp_replace(F.lower(text), "[^A-Za-z" + ASCII_WHITESPACE + "]", "")
    return _non_empty(F.split(kept, "[" + ASCII_WHITESPACE + "]+"))


def title_words(text: Column) -> Column:
    """Title words: lower-case and split on the space character only."""
    return _non_empty(F.split(F.lower(text), " ", -1))


def words(text: Column, profile: str) -> Column:
    """Dispatch on a tokenizer profile name."""
    fn = {
        "letters": letters_words,
        "no_punct": no_punct_words,
        "message": message_words,
        "title": title_words,
    }.get(profile)
    if fn is None:
        raise ValueError(f"unknown tokenizer profile {profile!r}; use one of {PROFILES}")
    return fn(text)


def numeronym(word: Column) -> Column:
    """First letter, the number of letters minus two, last letter
    (``localization`` gives ``l10n``)."""
    return F.concat(
        F.substring(word, 1, 1),
        (F.length(word) - 2).cast("string"),
        F.substring(word, -1, 1),
    )


def strip_control(text: Column) -> Column:
    """Trim every character up to U+0020 from both ends (Java's ``trim``)."""
    return F.regexp_replace(text, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def drop_trailing_cr(text: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(text, "\r\\z", "")
