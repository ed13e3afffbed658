"""Text cleaning and tokenising as JVM-side column expressions (no Python per row)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted before tokenising: tab, newline, carriage return, no-break
# space, zero-width space, and every code point from U+1F000 up (emoji and
# pictographs).
NOISE_PATTERN = "[\\t\\n\\r\\u00A0\\u200B\\x{1F000}-\\x{10FFFF}]"
# ASCII punctuation set apart with a space on each side:
# . , ? ! - ; * " : ( ) % # $ & _ / @ + = [ ] ^ > < ~ { } | ` and backslash.
ISOLATED_PUNCTUATION = ".,?!-;*\":()%#$&_/@+=[]^><~{}|`\\"
# Endings split off a token: n't first, then these clitics.
CLITICS = ("'s", "'re", "'ve", "'ll", "'d", "'m")
NULL_TEXT = "_##_"


def _char_class(chars: str) -> str:
    return "[" + "".join("\\" + c if c in "\\[]^-" else c for c in chars) + "]"


def split_whitespace(text: Column) -> Column:
    """Pieces between runs of (Unicode) white space, without empty pieces."""
    return F.filter(F.split(text, "(?U)\\s+"), lambda t: t != "")


def clean_tokens(text: Column) -> Column:
    """Tokens of a comment: noise deleted, punctuation set apart, clitics split, apostrophes stripped."""
    t = F.coalesce(text, F.lit(NULL_TEXT))
    t = F.regexp_replace(t, NOISE_PATTERN, "")
    t = F.regexp_replace(t, _char_class(ISOLATED_PUNCTUATION), " $0 ")
    toks = split_whitespace(t)
    clitic = "^(.*)(" + "|".join(CLITICS) + ")$"
    parts = F.transform(toks, lambda w: F.when(w.endswith("n't"),
                                               F.array(F.substring(w, F.lit(1), F.length(w) - 3), F.lit("n't")))
                        .when(w.rlike(clitic), F.array(F.regexp_extract(w, clitic, 1), F.regexp_extract(w, clitic, 2)))
                        .otherwise(F.array(w)))
    toks = F.filter(F.flatten(parts), lambda w: w != "")
    toks = F.transform(toks, lambda w: F.when(w.startswith("'"), F.substring(w, F.lit(2), F.length(w)))
                       .otherwise(w))
    return F.filter(toks, lambda w: w != "")


def clean_text(text: Column) -> Column:
    """The cleaned tokens joined by single spaces."""
    return F.array_join(clean_tokens(text), " ")


def word_tokens(text: Column, lower: bool = True) -> Column:
    """Runs of two or more word characters (Unicode letters, digits, underscore), lower-cased."""
    t = F.lower(text) if lower else text
    return F.regexp_extract_all(t, F.lit("(?U)\\w\\w+"), 0)


def ascii_alnum_tokens(text: Column, stop_words: Sequence[str] = ()) -> Column:
    """Runs outside A-Z, a-z, 0-9 become spaces; lower-case; drop 1-character tokens and stop words."""
    t = F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))
    toks = F.filter(F.split(t, " "), lambda w: F.length(w) > 1)
    if stop_words:
        stops = F.array(*[F.lit(s) for s in stop_words])
        toks = F.filter(toks, lambda w: ~F.array_contains(stops, w))
    return toks


def adjacent_pairs(tokens: Column) -> Column:
    """Adjacent token pairs joined by one space."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, F.lit(1), n), F.slice(tokens, F.lit(2), n),
                      lambda a, b: F.concat_ws(" ", a, b))
