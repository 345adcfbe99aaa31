"""Match key functions for comparing strings.

A *match key function* maps a string to a comparison key, and two strings match when their keys are
equal. Operators that group or join on strings accept one as their ``match`` argument. Keys are used
only for comparison; the original values are preserved.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import collate

from tallyhouse.functions.columns import ColumnLike, to_column

MatchKeyFn = Callable[[ColumnLike], Column]

# Unicode collation at primary strength (case- and accent-insensitive).
FOLDING_COLLATION = "UNICODE_CI_AI"


def exact(text: ColumnLike) -> Column:
    """Match strings by exact code point equality."""
    return to_column(text)


def match_by_collation(collation: str) -> MatchKeyFn:
    """Return a match key function for the given Spark collation."""
    return lambda text: collate(to_column(text), collation)


def folded(text: ColumnLike) -> Column:
    """Match ignoring case and accents in any script. Spaces and punctuation are significant."""
    return collate(to_column(text), FOLDING_COLLATION)
