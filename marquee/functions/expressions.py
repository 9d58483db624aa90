"""Built-in column expressions (JVM side, inside whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def title_variants(primary: str | Column = "primary_title", original: str | Column = "original_title") -> Column:
    """Distinct non-null spellings of a title, sorted by code point.

    Primary and original title collapse into one element when equal; the
    comparison is exact, so case, blanks and accents keep two elements.
    """
    p = F.col(primary) if isinstance(primary, str) else primary
    o = F.col(original) if isinstance(original, str) else original
    return F.array_sort(F.array_distinct(F.array_compact(F.array(p, o))))


def later_ts(left: Column, right: Column) -> Column:
    """The later of two record times: the time a joined pair comes into being."""
    return F.greatest(left, right)


def is_movie(movies: str | Column = "movies", movie_type: str = "movie") -> Column:
    """A best-scores set passes the movie test when its first entry is of the movie type."""
    m = F.col(movies) if isinstance(movies, str) else movies
    return F.coalesce(F.get(m, 0).getField("title_type") == F.lit(movie_type), F.lit(False))
