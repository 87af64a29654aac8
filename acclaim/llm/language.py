"""Language identification by cross-parsing: predict the language whose sample encodes a text in the fewest phrases."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    lit,
    min_by,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from acclaim.llm.automaton import PADDING, SuffixAutomaton
from acclaim.llm.batches import (
    strings_to_bytes,
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    sums,
)
from acclaim.llm.documents import filled, select_id_and_text
from acclaim.llm.words import plain

UNDETERMINED = "und"
# Texts are split into lanes of this many bytes for vectorized parsing. Phrases can span lane boundaries.
LANE_BYTES = 256
# Bytes of text parsed with each language's transition table before it is freed to make room for the next.
PARSE_BATCH_BYTES = 4 << 20

LanguageModel = dict[str, SuffixAutomaton]


@dataclass(frozen=True)
class SamplingConfig:
    """Model size limits: `passages` passages of `passage_chars` characters each for up to `max_languages` languages."""

    passages: int = 512
    passage_chars: int = 200
    max_languages: int = 256


def train_language_model(
    labeled_docs: DataFrame, config: SamplingConfig = SamplingConfig()
) -> LanguageModel:
    """Build one suffix automaton per language from a bounded sample of passages from the `(lang, text)` rows.

    Passages are hashed into buckets and each bucket keeps the one with the minimum hash. This deduplicates the sample,
    allows partial aggregation before the shuffle, and makes the result independent of row order. Rows with a null
    language or no letters are ignored. Raises ValueError if there are more than `config.max_languages` languages.
    """
    chunks = regexp_extract_all(
        filled(labeled_docs["text"]), lit(f"(?s).{{1,{config.passage_chars}}}"), 0
    )
    passages = labeled_docs.where(labeled_docs["lang"].isNotNull()).select(
        "lang", explode(chunks).alias("passage")
    )
    hashed = passages.where(col("passage").rlike(r"\p{L}")).withColumn(
        "hash", xxhash64("passage")
    )
    buckets = hashed.groupBy("lang", pmod("hash", lit(config.passages)))
    sampled = buckets.agg(min_by("passage", "hash").alias("passage"))
    sample_text = concat_ws(" ", sort_array(collect_list("passage"))).alias("text")
    samples = (
        sampled.groupBy("lang")
        .agg(sample_text)
        .orderBy("lang")
        .limit(config.max_languages + 1)
        .collect()
    )
    if len(samples) > config.max_languages:
        raise ValueError(
            f"There are more than {config.max_languages} languages; raise Sampling.max_languages."
        )
    return {
        lang: SuffixAutomaton(_normalise_to_bytes(pa.array([text]))[0].tobytes())
        for lang, text in samples
    }


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, the predicted language `lang_pred` of the full text, and a `score` from 0 to 1 for each row.

    Phrase counts are converted to bits: each phrase costs the logarithm of the sample length, which compensates for
    the longer matches in a larger sample. The score is the fraction of bits saved relative to the runner-up. It is 0
    on a tie, which is broken alphabetically, and 1 if the model has only one language. Texts that are null or have no
    letters get `und` with score 0, as do all texts if the model is empty. Null and duplicate ids are preserved, and
    empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            *_predict_languages(batch["text"], broadcast_model.value),
        ]

    return map_slices(
        select_id_and_text(docs),
        predict_batch,
        "doc_id long, lang_pred string, score double",
        PARSE_BATCH_BYTES,
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel
) -> tuple[list[str], np.ndarray]:
    languages = sorted(model)
    if not languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts))
    lanes, lane_offsets = _split_into_lanes(*_normalise_to_bytes(texts))
    bits = [
        sums(model[lang].count_phrases(lanes), lane_offsets)
        * _bits_per_phrase(model[lang])
        for lang in languages
    ]
    best, second_best = np.sort([*bits, np.full(len(texts), np.inf)], axis=0)[:2]
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    predictions = np.where(
        has_letter, np.array(languages, object)[np.argmin(bits, axis=0)], UNDETERMINED
    )
    return predictions.tolist(), np.where(
        has_letter, 1 - best / np.maximum(second_best, 1), 0.0
    )


def _bits_per_phrase(automaton: SuffixAutomaton) -> float:
    """Return the bits needed to encode a phrase as a position in the sample or one of 256 literal bytes."""
    return np.log2(automaton.size + 256)


def _normalise_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' lowercased words as bytes, each followed by one space, and the offsets of the texts."""
    data, offsets = strings_to_bytes(
        plain(pc.binary_join_element_wise(texts.cast(pa.string()), " ", ""))
    )
    is_space = data == ord(" ")
    extra_spaces = np.flatnonzero(is_space & np.roll(is_space, 1))
    return np.delete(data, extra_spaces), offsets - np.searchsorted(
        extra_spaces, offsets
    )


def _split_into_lanes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one lane per column and the lane offsets of the texts. Every text ends with padding."""
    lane_offsets = lengths_to_offsets(np.diff(offsets) // LANE_BYTES + 1)
    text_ids = offsets_to_segment_ids(lane_offsets)
    starts = offsets[text_ids] + LANE_BYTES * (
        np.arange(lane_offsets[-1]) - lane_offsets[text_ids]
    )
    lanes = sliding_window_view(
        np.append(data, np.zeros(LANE_BYTES, np.uint8)), LANE_BYTES
    )[starts]
    lanes[np.arange(LANE_BYTES) >= (offsets[text_ids + 1] - starts)[:, None]] = PADDING
    return np.ascontiguousarray(lanes.T), lane_offsets
