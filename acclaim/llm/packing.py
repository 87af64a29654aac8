"""Pack documents into training sequences alongside related documents retrieved with BM25.

The corpus is indexed in shards of a few megabytes, partitioned by row hash so that neither large sources nor duplicates
skew shard sizes. Every seed queries all shards, so the work is quadratic in corpus size, while memory use per task and
for the application is bounded. The `filling` module assigns tokens to sequences.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    rpad,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from acclaim.llm.batches import (
    BatchIterator,
    lengths_to_offsets,
    from_bytes,
    map_partitions,
    offsets_to_segment_ids,
    ranges,
    iter_rows,
)
from acclaim.llm.documents import select_id_and_text
from acclaim.llm.filling import PIECE_DTYPE, SHARD_SCHEMA, WindowFiller
from acclaim.llm.retrieval import (
    POSITION_BITS,
    SHARD_BITS,
    Bm25,
    InvertedIndex,
    RetrievalConfig,
    serialize_arrays,
    deserialize_arrays,
    narrow,
    get_shard_positions,
)
from acclaim.llm.tokenizing import TOKEN_DTYPE, encode_documents, resolve_tokenizer_path
from acclaim.llm.words import HashedWords
from acclaim.operators.numbering import with_running_totals
from acclaim.operators.skew import with_salt
from acclaim.runtime import stage, stage_large_rows
from acclaim.scratch import scratch_scope
from acclaim.sizes import inherit_size_bound

_CHUNK_BITS = 16
# Fixed size of a row in a shard, even for an empty document.
_ROW_OVERHEAD_BYTES = 64
# Shard columns not needed by `filling`: word count, full-window count (`whole`), and the documents with their tokens.
_SHARD_CONTENT_TYPES = {
    "words": "long",
    "whole": "long",
    "doc_ids": "array<long>",
    "tokens": "array<long>",
    "ids": "binary",
}
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(
    docs: DataFrame,
    window: int,
    end_id: int,
    tokenizer: str | None = None,
    retrieval: RetrievalConfig = RetrievalConfig(),
) -> DataFrame:
    """Split each document's token ids, followed by `end_id`, into pieces that fill sequences of `window` tokens.

    A long document first fills as many full windows as it can. Each unplaced document then seeds a window, fewest
    distinct terms first, which is filled with its top-ranked unplaced neighbours from the whole corpus. The document
    that overflows is split, and its remainder stays unplaced. Only the final sequence can be short.

    Each output row is a piece: `length` ids from `start` of a document with `doc_tokens` ids, placed at `offset` in
    `sequence_id`; `ids` stores them as little-endian uint32. Sequence ids start at 0. They depend on the table's layout
    only if a row is duplicated hundreds of times.

    A null or empty text is encoded as just `end_id`. Every row is packed, including those with null or duplicate ids.
    Score ties are broken by row hash and then by id. Empty input returns no rows.
    """
    shards = _index_shards(
        docs, window, end_id, resolve_tokenizer_path(tokenizer), retrieval
    )
    staged = stage_large_rows(shards, compression="zstd")
    count_exprs = (
        "size(doc_ids)",
        "words",
        "whole",
        "aggregate(left, 0L, (total, own) -> total + own)",
    )
    num_docs, num_words, num_full_windows, remaining_tokens = staged.selectExpr(
        *(f"coalesce(sum({expr}), 0)" for expr in count_exprs)
    ).first()
    with scratch_scope() as scope:
        filler = WindowFiller(
            window, Bm25(retrieval, num_docs, num_words), stage(shared_terms(staged))
        )
        placements = scope.keep(
            filler.place(
                inherit_size_bound(staged, staged.drop(*_SHARD_CONTENT_TYPES)),
                remaining_tokens,
                num_full_windows,
            )
        )
    window_counts = staged.select(
        "shard", "whole", shiftright("shard", _CHUNK_BITS + 10).alias("stretch")
    )
    first_sequence_ids = with_running_totals(
        window_counts, {"first": "whole"}, [], "stretch", ["shard"]
    ).select("shard", "first")
    joined = (
        staged.select("shard", "doc_ids", "tokens", "ids")
        .join(placements, "shard")
        .join(first_sequence_ids, "shard")
    )
    return map_partitions(joined.drop("shard"), partial(_cut, window), _PIECES_SCHEMA)


def shared_terms(shards: DataFrame) -> DataFrame:
    """Return each `term` found in multiple documents and its exact document frequency (`holders`) across all shards."""

    def extract_doc_frequencies(slices: BatchIterator) -> Iterator[list]:
        indexes = (InvertedIndex.load(index.as_py()) for (index,) in iter_rows(slices))
        return ([index.terms, index.holders.astype(np.int64)] for index in indexes)

    by_term = map_partitions(
        shards.select("index"), extract_doc_frequencies, "term long, holders long"
    ).groupBy("term")
    return (
        by_term.agg(F.sum("holders").alias("holders"))
        .where("holders > 1")
        .sortWithinPartitions("term")
    )


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per `pack_documents` sequence, with its ordered piece `lengths` and `ids` padded to `window`."""
    lengths = sort_array(collect_list(struct("offset", "length")))["length"]
    padding = lit(np.array(pad_id, TOKEN_DTYPE).tobytes())
    ids = rpad(
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)"),
        window * TOKEN_DTYPE.itemsize,
        padding,
    )
    return pieces.groupBy("sequence_id").agg(lengths.alias("lengths"), ids.alias("ids"))


def _index_shards(
    docs: DataFrame,
    window: int,
    end_id: int,
    tokenizer: str,
    retrieval: RetrievalConfig,
) -> DataFrame:
    """Tokenize and index `docs` into one row per shard, with the `SHARD_SCHEMA` and `_SHARD_CONTENT_TYPES` columns."""
    doc_texts = select_id_and_text(docs)
    total_bytes = doc_texts.agg(
        F.sum(octet_length("text").cast("long") + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / retrieval.shard_bytes)

    def index_partition(slices: BatchIterator) -> Iterator[list]:
        rows = (
            row
            for batch in slices
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            chunks = _split_shard(shard_rows, 2 * retrieval.shard_bytes)
            for shard_key, (doc_ids, texts) in enumerate(chunks, shard << _CHUNK_BITS):
                token_ids, offsets = encode_documents(tokenizer, texts, end_id)
                index, (full_windows, remainders) = InvertedIndex.of(
                    HashedWords.terms(texts)
                ), np.divmod(np.diff(offsets), window)
                term_counts = np.bincount(index.docs, minlength=len(texts))
                seed_order = np.argsort(term_counts, kind="stable")
                initial_state = (
                    shard_key,
                    term_counts,
                    remainders,
                    seed_order[remainders[seed_order] > 0],
                    index.dump(),
                    b"",
                )
                content = (
                    int(index.lengths.sum()),
                    full_windows.sum(),
                    doc_ids,
                    np.diff(offsets),
                    serialize_arrays(narrow(token_ids)),
                )
                yield [[value] for value in (*initial_state, *content)]

    salted = with_salt(
        doc_texts.withColumn("hash", xxhash64("doc_id", "text")), ["hash"], "salt"
    )
    sharded = salted.select(
        pmod(xxhash64("hash", "salt"), lit(num_shards)).alias("shard"), "doc_id", "text"
    )
    partitioned = sharded.repartitionById(
        num_shards, col("shard").cast("int")
    ).sortWithinPartitions(*sharded.columns)
    return map_partitions(
        partitioned,
        index_partition,
        ", ".join([SHARD_SCHEMA, *map(" ".join, _SHARD_CONTENT_TYPES.items())]),
    )


def _cut(window: int, slices: BatchIterator) -> Iterator[list]:
    """Yield each shard's pieces: its full windows, with sequence ids starting at `first`, and its placed remainders."""
    for doc_ids, doc_lengths, token_ids, placements, first_sequence_id in iter_rows(
        slices
    ):
        token_counts = doc_lengths.values.to_numpy()
        window_counts = token_counts // window
        full_pieces = np.zeros(window_counts.sum(), PIECE_DTYPE)
        positions = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        full_pieces["doc"], full_pieces["length"] = positions << SHARD_BITS, window
        full_pieces["left"] = token_counts[positions] - window * ranges(
            np.zeros_like(window_counts), window_counts
        )
        full_pieces["sequence"] = first_sequence_id.as_py() + np.arange(
            len(full_pieces)
        )
        pieces = np.append(full_pieces, np.frombuffer(placements.as_py(), PIECE_DTYPE))
        pieces = pieces[
            np.lexsort((-pieces["left"], get_shard_positions(pieces["doc"])))
        ]
        doc_indices = get_shard_positions(pieces["doc"])
        piece_offsets = lengths_to_offsets(pieces["length"])
        span_columns = (
            token_counts[doc_indices] - pieces["left"],
            pieces["length"],
            token_counts[doc_indices],
        )
        piece_tokens = from_bytes(
            next(deserialize_arrays(token_ids.as_py())).astype(TOKEN_DTYPE),
            piece_offsets,
        )
        yield [
            doc_ids.values.take(doc_indices),
            *span_columns,
            pieces["sequence"],
            pieces["offset"],
            piece_tokens,
        ]


def _split_shard(
    rows: Iterator[tuple], max_bytes: int
) -> Iterator[tuple[list, pa.Array]]:
    """Yield a shard's ids and texts as one chunk, or several if very large or duplicate rows make it oversized."""
    doc_ids, texts, chunk_size = [], [], 0
    for _, doc_id, text in rows:
        if chunk_size >= max_bytes or len(texts) == 1 << POSITION_BITS:
            yield doc_ids, pa.array(texts, pa.string())
            doc_ids, texts, chunk_size = [], [], 0
        doc_ids.append(doc_id)
        texts.append(text)
        chunk_size += len(text) + _ROW_OVERHEAD_BYTES
    yield doc_ids, pa.array(texts, pa.string())
