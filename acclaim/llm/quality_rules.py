"""Line-level quality filtering: remove lines that fail a rule, and reject documents that lose too much text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from acclaim.llm.batches import (
    strings_to_bytes,
    lengths_to_offsets,
    map_slices,
    offsets_to_segment_ids,
    make_sliced_udf,
    sums,
)
from acclaim.llm.documents import pack_row, filled, select_id_and_text, unpack_row
from acclaim.llm.words import Words

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
# Sentence-ending punctuation in Latin, East Asian, Indic and Arabic scripts.
SENTENCE_END_PATTERN = r"[.!?…。！？।؟]|[:;]\s*$"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = ("|", " » ", " › ", " > ", " · ", " • ")
# Navigation link labels, matched against the whole line.
MENU_ENTRIES = (
    "home",
    "menu",
    "next",
    "previous",
    "log in",
    "sign in",
    "sign up",
    "read more",
    "contact us",
    "back to top",
    "skip to content",
)
# Phrases typical of legal, technical and promotional notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "lorem ipsum",
)

_REPEAT_WINDOW = 3
_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
              base_failed boolean, kept boolean, n_punctuation_lines long, n_navigation_lines long,
              n_boilerplate_lines long, removed_chars long, cleaned_text string"""


@dataclass(frozen=True)
class LineRules:
    """Thresholds for the quality rules. Words are split on ASCII whitespace; lines with no words are always kept.

    A line fails the *punctuation* rule if it contains no sentence ending, or if it has more than `symbols_per_word`
    symbols and exclamation marks per word, not counting the first two. It is *navigation* if it is a common link
    label, or has at least one menu separator per `words_per_separator` words. It is *boilerplate* if it has at most
    `notice_words` words and contains a boilerplate phrase, or if it has at least `repeated_line_words` words and
    duplicates an earlier line.

    Plain text is often hard-wrapped mid-sentence, so a line of `min_wrap_chars` to `max_wrap_chars` characters
    inherits the sentence ending of the next line, for up to `wrapped_lines` consecutive lines.

    A document fails the base checks if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    its words are in trigrams that repeat within it. Otherwise it is kept unless its failing lines contain more than
    `max_loss_percent` of its non-whitespace characters.
    """

    symbols_per_word: float = 0.5
    words_per_separator: int = 5
    notice_words: int = 30
    repeated_line_words: int = 4
    min_wrap_chars: int = 50
    max_wrap_chars: int = 100
    wrapped_lines: int = 4
    min_words: int = 50
    max_repeat_percent: int = 50
    max_loss_percent: int = 40


def assess_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the `doc_id`, quality metrics, `kept` flag and cleaned text for each row of `docs`.

    `cleaned_text` is the text without its failing lines, or null if no line fails. Each text is assessed in full and
    independently, without a shuffle, so null and duplicate ids pass through and duplicate rows get the same result.
    A null or empty text has all counts 0 and fails the base checks. Empty input returns no rows.
    """

    def assess_batch(batch: pa.RecordBatch) -> list:
        return [batch["doc_id"], *_assess_texts(batch["text"], rules)]

    return map_slices(
        select_id_and_text(docs), assess_batch, f"doc_id long, {_ASSESSMENT_SCHEMA}"
    )


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Return the rows that pass `assess_documents`, with failing lines removed and all columns preserved."""
    assess_udf = make_sliced_udf(
        docs.sparkSession,
        lambda batch: _assess_texts(batch[0], rules),
        _ASSESSMENT_SCHEMA,
    )
    assessed_df = docs.select(
        pack_row(docs), assess_udf(filled(docs["text"])).alias("verdict")
    )
    return unpack_row(assessed_df.where("verdict.kept"), col("verdict.cleaned_text"))


def _assess_texts(texts: pa.Array, rules: LineRules) -> list:
    line_lists = pc.split_pattern(texts.cast(pa.string()), "\n")
    lines = line_lists.flatten()
    offsets = line_lists.offsets.to_numpy()
    words = Words.split(lines)
    char_counts = pc.utf8_length(lines).to_numpy() - _count_bytes(lines, WHITE_SPACE)
    symbol_counts = _count_bytes(lines, SYMBOLS)
    is_duplicate = _flag_duplicate_lines(lines, offsets) & (words.lengths > 0)
    failure_masks = _line_failures(
        lines, offsets, words.lengths, symbol_counts, is_duplicate, rules
    )
    is_removed = np.logical_or.reduce(failure_masks)

    n_words, word_chars, removed_chars = (
        sums(values, offsets)
        for values in (words.lengths, char_counts, char_counts * is_removed)
    )
    n_repeat_words = _count_repeated_words(words.ids, words.bounds[offsets])
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    is_kept = ~base_failed & (
        100 * removed_chars <= rules.max_loss_percent * word_chars
    )
    remaining_lines = pa.ListArray.from_arrays(
        lengths_to_offsets(sums(~is_removed, offsets)), lines.filter(~is_removed)
    )
    cleaned_text = pc.if_else(
        removed_chars > 0, pc.binary_join(remaining_lines, "\n"), None
    )
    metrics = [
        n_words,
        word_chars,
        sums(symbol_counts, offsets),
        sums(is_duplicate, offsets),
        n_repeat_words,
    ]
    return [
        *metrics,
        base_failed,
        is_kept,
        *(sums(mask, offsets) for mask in failure_masks),
        removed_chars,
        cleaned_text,
    ]


def _line_failures(
    lines: pa.Array,
    offsets: np.ndarray,
    word_counts: np.ndarray,
    symbol_counts: np.ndarray,
    is_duplicate: np.ndarray,
    rules: LineRules,
) -> list[np.ndarray]:
    """Return masks of the lines that fail the punctuation, navigation and boilerplate rules, in that order."""
    mark_counts = symbol_counts + _count_bytes(lines, b"!")
    fails_punctuation = ~_reaches_sentence_end(lines, offsets, rules) | (
        mark_counts - 2 > rules.symbols_per_word * word_counts
    )
    separator_counts = sum(
        pc.count_substring(lines, separator).to_numpy() for separator in MENU_SEPARATORS
    )
    short_lines = pc.if_else(word_counts <= rules.notice_words, lines, "")
    is_link = _matches(short_lines, rf"(?i)^\W*({'|'.join(MENU_ENTRIES)})\W*$")
    is_navigation = is_link | (
        separator_counts * rules.words_per_separator >= word_counts
    )
    is_boilerplate = _matches(short_lines, f"(?i){'|'.join(BOILERPLATE_PHRASES)}") | (
        is_duplicate & (word_counts >= rules.repeated_line_words)
    )
    return [
        mask & (word_counts > 0)
        for mask in (fails_punctuation, is_navigation, is_boilerplate)
    ]


def _reaches_sentence_end(
    lines: pa.Array, offsets: np.ndarray, rules: LineRules
) -> np.ndarray:
    """Flag lines that contain a sentence ending, and wrapped lines that lead up to one in the same text."""
    line_lengths = pc.utf8_length(lines).to_numpy()
    reaches_end = _matches(lines, SENTENCE_END_PATTERN)
    is_wrapped = (line_lengths >= rules.min_wrap_chars) & (
        line_lengths <= rules.max_wrap_chars
    )
    is_wrapped[offsets[1:] - 1] = False
    for _ in range(rules.wrapped_lines):
        reaches_end = reaches_end | (is_wrapped & np.roll(reaches_end, -1))
    return reaches_end


def _matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)


def _count_bytes(lines: pa.Array, target_bytes: bytes) -> np.ndarray:
    data, offsets = strings_to_bytes(lines)
    flags = data.tobytes().translate(bytes(byte in target_bytes for byte in range(256)))
    return np.diff(np.searchsorted(np.flatnonzero(np.frombuffer(flags, bool)), offsets))


def _flag_duplicate_lines(lines: pa.Array, offsets: np.ndarray) -> np.ndarray:
    line_keys = (
        offsets_to_segment_ids(offsets) << 32
        | pc.dictionary_encode(lines).indices.to_numpy()
    )
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return is_duplicate


def _count_repeated_words(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text. N-gram groups are refined one word at a time."""
    text_ids = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _REPEAT_WINDOW <= offsets[1:][text_ids]
    )
    group_ids = text_ids[starts]
    for position in range(_REPEAT_WINDOW):
        _, group_ids, group_sizes = np.unique(
            group_ids << 32 | word_ids[starts + position],
            return_inverse=True,
            return_counts=True,
        )
        is_repeated = group_sizes[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return sums(is_covered, offsets)
