"""Helpers for quoting and deduplicating column names derived from data."""

from collections.abc import Iterable
from itertools import count


def quote_identifier(name: str) -> str:
    """Backtick-quote a column name so it can be selected even if it contains special characters."""
    return f"`{name.replace('`', '``')}`"


def unique_column_names(
    labels: Iterable[str], used_names: Iterable[str] = ()
) -> list[str]:
    """Return a unique column name for each label.

    Spark resolves column names case-insensitively. A label that is empty or collides with a used
    name gets a numeric suffix, as in `Text`, `text_2`.
    """
    names, used_names = [], {"", *used_names}
    for label in labels:
        candidates = (f"{label}_{n}" if n > 1 else label for n in count(1))
        names.append(
            next(name for name in candidates if name.casefold() not in used_names)
        )
        used_names.add(names[-1].casefold())
    return names
