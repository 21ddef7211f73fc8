"""Text cleaning and tokenization as native Spark expressions.

Cleaning runs in a fixed order that affects the result: lowercase, remove URLs, remove tags, replace
punctuation with spaces, remove digits, collapse whitespace. Removal does not insert a space, so
``kota<br>desa`` becomes one word. Removing a URL inside a tag may also remove the tag's ``>``.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from topicloom.config import CORPUS_SETTINGS, RunConfig

# Explicit because Java's \s and \w are ASCII-only, and their Unicode variants differ from these.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x{85}\p{Z}"
WORD_CHARACTERS = r"\p{L}\p{N}_"
DIGIT = r"\p{Nd}"
# "http" or "www", then non-whitespace. A leading character class scans faster than an alternation.
_REST_OF_URL = rf"(?:(?<=h)ttp|(?<=w)ww)[^{WHITE_SPACE}]+"
URL = f"[hw]{_REST_OF_URL}"
URL_OR_DIGIT = f"[hw{DIGIT}](?:{_REST_OF_URL}|(?<![hw]))"
TAG = r"<[^>]++>"
# A "<" with no closing ">". Consuming the rest of the text keeps matching linear on repeated "<".
UNCLOSED_TAIL = r"<[^>]*+\z"

_ASCII_NON_WORD = re.compile(r"[^\w\x80-\U0010ffff]", re.ASCII)


def lower_case(text: Column | str) -> Column:
    """Lowercase text using full Unicode rules; null becomes the empty string."""
    return F.lower(F.coalesce(text, F.lit("")))


def strip_urls(text: Column | str) -> Column:
    """Remove each "http" or "www", even mid-word, along with the non-whitespace that follows."""
    return F.regexp_replace(text, URL, "")


def strip_tags(text: Column | str) -> Column:
    """Remove non-empty ``<...>`` tags, even across lines. Script bodies and entities are kept."""
    return F.regexp_replace(text, f"{TAG}|({UNCLOSED_TAIL})", "$1")


def strip_punctuation(text: Column | str) -> Column:
    """Replace everything except letters, numbers, underscores and whitespace with spaces."""
    return F.regexp_replace(text, f"[^{WORD_CHARACTERS}{WHITE_SPACE}]", " ")


def strip_digits(text: Column | str) -> Column:
    """Remove decimal digits in any script. Other numerals, such as superscripts, are kept."""
    return F.regexp_replace(text, DIGIT, "")


def collapse_white_space(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim the result."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


CLEANING_STEPS = (
    lower_case,
    strip_urls,
    strip_tags,
    strip_punctuation,
    strip_digits,
    collapse_white_space,
)


def clean(text: Column | str) -> Column:
    """Apply all ``CLEANING_STEPS`` in order."""
    for step in CLEANING_STEPS:
        text = step(text)
    return text


def count_urls(text: Column | str) -> Column:
    """Count the URLs that ``strip_urls`` would remove."""
    return F.regexp_count(text, F.lit(URL))


def count_tags(text: Column | str) -> Column:
    """Count the tags that ``strip_tags`` would remove."""
    # The sentinel tag always adds exactly one match, and closes any dangling "<" in linear time.
    return F.regexp_count(F.concat(text, F.lit("<end>")), F.lit(TAG)) - 1


def words(text: Column | str, min_length: int = 1) -> Column:
    """Extract the words of ``clean(text)`` in order, using fewer passes over the text.

    Matching words directly makes the punctuation and whitespace steps unnecessary. If the text
    contains no "<", URLs and digits are removed in a single pass.
    """
    lowered = lower_case(text)
    multi_pass = strip_digits(strip_tags(strip_urls(lowered)))
    single_pass = F.regexp_replace(lowered, URL_OR_DIGIT, "")
    stripped = F.when(F.contains(text, F.lit("<")), multi_pass).otherwise(single_pass)
    return F.regexp_extract_all(
        stripped, F.lit(f"[{WORD_CHARACTERS}]{{{min_length},}}"), 0
    )


@dataclass(frozen=True)
class Tokenizer:
    """Splits text into tokens, filtering by stop words and length bounds.

    Stop words are compared with cleaned words without normalization, so an entry that is
    capitalized or contains a space, hyphen or apostrophe never matches.
    """

    stop_words: frozenset[str] = frozenset()
    config: RunConfig = field(default_factory=RunConfig)

    def tokens(self, text: Column | str) -> Column:
        """Return the tokens in order, including duplicates. Null text gives an empty array."""
        return self._words_of_token_length(text, f"NOT {self._listed()}")

    def stopped_words(self, text: Column | str) -> Column:
        """Return the words within the length bounds that are filtered out as stop words."""
        return self._words_of_token_length(text, self._listed())

    def word_outcomes(self, cleaned_words: Column | str) -> Column:
        """Classify each word in an array as 'too_short', 'too_long', 'stop_word' or 'kept'."""
        outcome = f"""
            CASE WHEN length(word) < {self.config.min_token_length} THEN 'too_short'
                 WHEN length(word) > {self.config.max_token_length} THEN 'too_long'
                 WHEN {self._listed()} THEN 'stop_word'
                 ELSE 'kept' END"""
        return F.call_function("transform", cleaned_words, F.expr(f"word -> {outcome}"))

    def digest(self) -> str:
        """Hash the settings and stop words that determine corpus selection and tokenization."""
        settings = [getattr(self.config, name) for name in CORPUS_SETTINGS]
        return hashlib.sha256(
            json.dumps([settings, sorted(self.stop_words)]).encode()
        ).hexdigest()

    def _words_of_token_length(self, text: Column | str, condition: str) -> Column:
        max_length = self.config.max_token_length
        # Check the byte length first: it is cheap and avoids counting code points for most words.
        within_limit = (
            f"(octet_length(word) <= {max_length} OR length(word) <= {max_length})"
        )
        predicate = F.expr(f"word -> {within_limit} AND {condition}")
        return F.call_function(
            "filter", words(text, self.config.min_token_length), predicate
        )

    def _listed(self) -> str:
        """Build a SQL stop-word predicate on ``word``, which Catalyst turns into a hash set lookup.

        ``Column.isin`` would cost a JVM call per word. Entries with ASCII punctuation can never
        match and are omitted, so nothing needs escaping.
        """
        entries = sorted(
            word for word in self.stop_words if not _ASCII_NON_WORD.search(word)
        )
        return "(word IN ('" + "','".join(entries) + "'))"
