"""Word lists inlined in an expression as hash tables, so that words can be looked up without an explode or join."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod
from pyspark.sql.types import ArrayType, MapType, StringType

# The map is sent to every executor as part of the query plan. A list that exceeds either limit must be joined instead.
MAP_ENTRIES = 200_000
MAP_BYTES = 8 << 20

_ENTRIES_PER_BUCKET = 2

WordMap = Callable[[Column], Column]


def build_word_map(entries: DataFrame, value: str) -> WordMap | None:
    """Build a function that maps a word to its `value` in `entries`, or to null. Return None if `entries` is too large.

    Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
    """
    hashed_df = entries.selectExpr("hash(word)", "word", f"{value} AS value")
    arrow_table = hashed_df.limit(MAP_ENTRIES + 1).toArrow()
    if len(arrow_table) > MAP_ENTRIES or arrow_table.nbytes > MAP_BYTES:
        return None
    buckets = [{} for _ in range(len(arrow_table) // _ENTRIES_PER_BUCKET + 1)]
    for word_hash, word, word_value in zip(*arrow_table.to_pydict().values()):
        buckets[word_hash % len(buckets)][word] = word_value
    schema = ArrayType(MapType(StringType(), hashed_df.schema["value"].dataType))
    hash_table = from_json(lit(json.dumps(buckets)), schema, {"mode": "FAILFAST"})
    return lambda word: hash_table[pmod(F.hash(word), lit(len(buckets)))][word]
