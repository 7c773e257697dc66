"""Dictionary-free tokenization and character n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the Han script. Its main block and two planes are also listed explicitly, because they gain characters
# with every Unicode version, and the JVM and Python, which both use this pattern, support different versions.
HAN_PATTERN = "[\u4e00-\u9fff\\p{Script=Han}\U00020000-\U0003fffd]"
RUN_BOUNDARY = " "


def unicode_lower(text: Column | str) -> Column:
    """Lowercase text using locale-independent Unicode rules.

    Plain `lower` uses the JVM's locale, so under a Turkish locale it maps I to dotless i (U+0131).
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens. Intended for scripts that use word separators."""
    return F.regexp_extract_all(unicode_lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def han_runs(text: Column) -> Column:
    """Extract the maximal runs of Han characters."""
    return F.regexp_extract_all(text, F.lit(f"{HAN_PATTERN}++"), 0)


def han_ngrams(text: Column, length: int) -> Column:
    """Extract all overlapping n-grams of `length` Han characters in a single pass."""
    return F.regexp_extract_all(text, F.lit(f"(?=({HAN_PATTERN}{{{length}}}))."), 1)


def han_contexts(text: Column, max_length: int) -> Column:
    """Extract a context window at the start of each Han bigram.

    A window is the preceding character (`RUN_BOUNDARY` at the start of a run), followed by up to
    `max_length` characters of the run.
    """
    runs = F.concat(F.lit(RUN_BOUNDARY), F.array_join(han_runs(text), RUN_BOUNDARY))
    return F.regexp_extract_all(
        runs, F.lit(f"(?=(.{HAN_PATTERN}{{2,{max_length}}}))."), 1
    )


def is_han(text: Column) -> Column:
    """Check whether the text is non-empty and contains only Han characters."""
    return text.rlike(rf"\A{HAN_PATTERN}++\z")
