"""Count tokens per document, then run truncation and token budget queries without re-tokenizing.

`count_tokens` stores the token count of every prefix, using one byte per character in a form that compresses well.
Each count matches the result of encoding that prefix on its own. Counting requires no shuffle.
"""

import os
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, when

from acclaim.llm.batches import strings_to_bytes, map_slices, make_sliced_udf
from acclaim.llm.documents import pack_row, filled, select_id_and_text, unpack_row
from acclaim.llm.prefix_counts import PrefixCounts, prefix_counter

DEFAULT_MODEL = "piece_bpe_32k.model"

_COUNTS_SCHEMA = (
    "doc_id long, n_bytes long, n_tokens long, fitting_chars long, steps binary"
)
_REPORT_METRICS = (
    "documents",
    "cut_documents",
    "tokens",
    "kept_tokens",
    "chars",
    "kept_chars",
)


def model_path(path: str | None = None) -> str:
    """Return `path`, or the default model file in `TOKENIZER_DIR`. The file must be readable from every executor."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


def count_tokens(docs: DataFrame, budget: int, model: str | None = None) -> DataFrame:
    """Return each document's `n_bytes`, `n_tokens`, `fitting_chars` and serialized prefix counts (`steps`).

    `fitting_chars` is the length of the longest prefix within `budget` tokens. `model` is either a SentencePiece BPE
    model, which treats strings like "<s>" as ordinary text, or the `.json` file of a byte-level BPE, which counts each
    added token as one token. BOS and EOS tokens are not counted.

    Null and empty texts have zero tokens, invalid UTF-8 is replaced first, and long texts are counted in full. Null
    ids, duplicate ids and duplicate rows pass through, other columns are ignored, and empty input returns no rows.
    """
    path = model_path(model)

    def count_batch(batch: pa.RecordBatch) -> list:
        counts = prefix_counter(path).count(batch["text"])
        n_bytes = np.diff(strings_to_bytes(batch["text"])[1])
        return [
            batch["doc_id"],
            n_bytes,
            counts.totals,
            counts.longest_within(budget),
            counts.dump(),
        ]

    return map_slices(select_id_and_text(docs), count_batch, _COUNTS_SCHEMA)


def tokens_in_prefix(token_counts: DataFrame, n_chars: Column) -> Column:
    """Return the token count of the first `n_chars` characters for each row of `count_tokens` output.

    A null or negative `n_chars` is treated as 0.
    """
    return _query_steps(token_counts, PrefixCounts.tokens_in, n_chars)


def longest_prefix(token_counts: DataFrame, budget: Column) -> Column:
    """Return the character length of the longest prefix within `budget` tokens for each row of `count_tokens` output.

    A null or negative `budget` is treated as 0.
    """
    return _query_steps(token_counts, PrefixCounts.longest_within, budget)


def budget_report(token_counts: DataFrame, budgets: Iterable[int]) -> DataFrame:
    """Summarize the effect of `truncate_documents` at each distinct budget, in one pass over `count_tokens` output.

    `documents`, `tokens` and `chars` are the totals before truncation, `cut_documents` counts the truncated documents,
    and `kept_tokens` and `kept_chars` are what remains. A truncated text may fall short of its budget because one
    character can take several tokens. Negative budgets are treated as 0 and null `steps` as an empty text. Duplicate
    rows are counted each time. Empty input or empty `budgets` returns no rows.
    """
    unique_budgets = sorted({max(budget, 0) for budget in budgets})

    def summarize_batch(batch: pa.RecordBatch) -> list:
        counts = PrefixCounts.load(batch["steps"])
        rows = np.zeros((len(unique_budgets), 1 + len(_REPORT_METRICS)), np.int64)
        for row, budget in zip(rows, unique_budgets):
            kept_chars = counts.longest_within(budget)
            is_truncated = counts.totals > budget
            token_totals = counts.totals.sum(), counts.tokens_in(kept_chars).sum()
            row[:] = (
                budget,
                len(batch),
                is_truncated.sum(),
                *token_totals,
                len(counts.steps),
                kept_chars.sum(),
            )
        return list(rows.T)

    partial_sums = map_slices(
        token_counts.select("steps"),
        summarize_batch,
        ", ".join(f"{name} long" for name in ("budget", *_REPORT_METRICS)),
    )
    return partial_sums.groupBy("budget").agg(
        *[F.sum(name).alias(name) for name in _REPORT_METRICS]
    )


def truncate_documents(
    docs: DataFrame, budget: int, model: str | None = None
) -> DataFrame:
    """Truncate each text to its longest prefix within `budget` tokens, keeping all rows and columns of `docs`.

    Null texts stay null, and `n_chars` is updated if present.
    """
    path = model_path(model)

    def compute_prefix_lengths(batch: pa.RecordBatch) -> list:
        return [prefix_counter(path).count(batch[0]).longest_within(budget)]

    prefix_length = make_sliced_udf(
        docs.sparkSession, compute_prefix_lengths, "chars int"
    )(filled(docs["text"]))["chars"]
    text = filled(col("row.text"))
    truncated_text = when(col("chars") < length(text), left(text, "chars"))
    return unpack_row(
        docs.select(pack_row(docs), prefix_length.alias("chars")), truncated_text
    )


def _query_steps(
    token_counts: DataFrame,
    query_fn: Callable[[PrefixCounts, np.ndarray], np.ndarray],
    limit: Column,
) -> Column:
    def query_batch(batch: pa.RecordBatch) -> list:
        return [query_fn(PrefixCounts.load(batch[0]), batch[1].fill_null(0).to_numpy())]

    return make_sliced_udf(token_counts.sparkSession, query_batch, "answer long")(
        token_counts["steps"], limit.cast("long")
    )["answer"]
