"""Column expressions that clean post text the way the sentiment model expects.

Every function maps a string ``Column`` to a ``Column`` and uses only built-in
Spark SQL functions, so the whole cleaner runs inside whole-stage code
generation. Regular expressions are Java's; their character classes are ASCII.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"

# A link: 'http' or 'www.' plus the non-whitespace run right after it (at least one character).
URL_PATTERN = r"(?:http|www\.)[^ \t\n\x0B\f\r]+"

# A mention: '@' plus a run of ASCII letters, digits and '_'.
MENTION_PATTERN = r"@[A-Za-z0-9_]+"

# One character that is not a-z, a digit or ASCII whitespace.
SYMBOL_PATTERN = r"[^a-z0-9 \t\n\x0B\f\r]"

WHITESPACE_RUN_PATTERN = r"[ \t\n\x0B\f\r]+"

# Runs of anything but a-z and digits: symbol replacement and whitespace squeezing in one pass.
NON_ALNUM_RUN_PATTERN = r"[^a-z0-9]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exclaim_count(text: Column | str) -> Column:
    """Number of '!' in the raw text, those inside links included; NULL for NULL text.

    Counted as the length lost by removing every '!', a plain string replace
    rather than a regular-expression match per row.
    """
    t = _col(text)
    return F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit("")))


def lowercase_text(text: Column | str) -> Column:
    """Unicode lower-casing; a NULL text becomes the empty string."""
    return F.lower(F.coalesce(_col(text), F.lit("")))


def strip_urls(text: Column | str) -> Column:
    """Replaces each link with one space; matches may start inside a word."""
    return F.regexp_replace(_col(text), URL_PATTERN, " ")


def strip_mentions(text: Column | str) -> Column:
    """Replaces each '@handle' with one space."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, " ")


def strip_symbols(text: Column | str) -> Column:
    """Replaces every character other than a-z, digits and whitespace with a space, one for one."""
    return F.regexp_replace(_col(text), SYMBOL_PATTERN, " ")


def squeeze_whitespace(text: Column | str) -> Column:
    """Collapses whitespace runs to one space and trims both ends."""
    return F.trim(F.regexp_replace(_col(text), WHITESPACE_RUN_PATTERN, " "))


def clean_text(text: Column | str) -> Column:
    """The full cleaner: lower-case, drop links, drop mentions, keep a-z and digits, squeeze.

    Equal to ``squeeze_whitespace(strip_symbols(strip_mentions(strip_urls(lowercase_text(t)))))``
    but with three regular-expression passes instead of four: after the mentions are gone,
    every run of characters outside a-z and 0-9 becomes a single space. Links go before
    mentions so that '@ahttp://x' loses its link first.
    """
    no_links = strip_urls(lowercase_text(text))
    no_mentions = strip_mentions(no_links)
    return F.trim(F.regexp_replace(no_mentions, NON_ALNUM_RUN_PATTERN, " "))


def char_count(clean: Column | str) -> Column:
    """Characters of the cleaned text, inner spaces included."""
    return F.length(_col(clean))


def word_count(clean: Column | str) -> Column:
    """Pieces of the cleaned text split at spaces; the empty text counts as one word."""
    return F.size(F.split(_col(clean), " "))
