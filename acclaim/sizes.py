"""How large stored tables are. The size is observed while a table is written, so asking for it starts no job."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class TableSize:
    """A table's rows and the bytes in its string and binary columns. Unless `exact`, these are upper bounds."""

    rows: int
    text_bytes: int = 0
    exact: bool = True


_SIZE_CACHE: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


def observe_size(rows: DataFrame) -> tuple[DataFrame, Callable[[], TableSize]]:
    """`rows` for a single write, and a function that gives their size once it is done."""
    observation = Observation()
    return rows.observe(observation, *_size_aggregates(rows)), lambda: TableSize(
        **observation.get
    )


def record_size(stored: DataFrame, size: TableSize) -> DataFrame:
    """Remember the size of a table, and return the table."""
    _SIZE_CACHE[stored] = size
    return stored


def inherit_size_bound(whole: DataFrame, part: DataFrame) -> DataFrame:
    """Return `part`, which has no more rows or text than `whole` and so inherits its known size as a bound."""
    if part is whole or whole not in _SIZE_CACHE:
        return part
    return record_size(part, replace(_SIZE_CACHE[whole], exact=False))


def has_exact_size(stored: DataFrame) -> bool:
    """Whether the exact size of a table is known."""
    return stored in _SIZE_CACHE and _SIZE_CACHE[stored].exact


def size_of(stored: DataFrame) -> TableSize:
    """The exact size. For a table that the library has not written itself this takes a job, but only once."""
    if not has_exact_size(stored):
        record_size(stored, TableSize(*stored.agg(*_size_aggregates(stored)).first()))
    return _SIZE_CACHE[stored]


def size_bound(stored: DataFrame) -> TableSize:
    """Like `size_of`, but content with an upper bound where one is known."""
    return _SIZE_CACHE.get(stored) or size_of(stored)


def _size_aggregates(rows: DataFrame) -> list[Column]:
    texts = [
        name.replace("`", "``")
        for name, kind in rows.dtypes
        if kind in ("string", "binary")
    ]
    lengths = " + ".join(
        ["0L", *(f"coalesce(octet_length(`{name}`), 0)" for name in texts)]
    )
    return [
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({lengths}), 0) AS text_bytes"),
    ]
