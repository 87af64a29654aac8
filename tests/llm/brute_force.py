"""Brute-force reference implementations of the operators."""

import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from acclaim.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import Rows


def shingles(text: str | None) -> frozenset:
    words = tuple((text or "").encode().lower().split())
    return frozenset(
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicates(rows: Rows, threshold_pct: int) -> list[tuple]:
    sets = [shingles(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    results = []
    for index, component in connected_components(range(len(rows)), edges).items():
        doc_id = rows[index][0]
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        results.append(
            (
                doc_id,
                len(sets[index]),
                min_doc_id,
                doc_id is not None and doc_id == min_doc_id,
            )
        )
    return results


def find_repeated_spans(rows: Rows, window: int) -> list[tuple]:
    """Return (doc_id, byte length, repeated spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + window]
        for text in texts
        for start in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if counts[text[start : start + window]] > 1:
                removed_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if removed
        ]
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, removed_mask) if not removed
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple((run[0], run[-1] + 1) for run in runs),
                remaining_bytes,
            )
        )
    return results


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def alignment_score(item, passage) -> int:
    best_score, prev_row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (2 if item_word == passage_word else -1),
                    prev_row[j + 1] - 1,
                    row[-1] - 1,
                )
            )
        best_score, prev_row = max(best_score, *row), row
    return best_score


def count_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in sample:
            stop += 1
        count, start = count + 1, stop
    return count


def tokenize_words(text: str | None) -> list[str]:
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\u00c0-\u00ff]+", text or "")
    ]


def find_spelling_variants(
    counts: dict[str, int], min_count_ratio: int = 10
) -> list[tuple]:
    """Return (word, preferred form, root, count, neighbour count, preferred form's count), sorted by word."""
    alphabet = ["", *set("".join(counts))]
    neighbours = {}
    forms = {}
    for word, count in counts.items():
        positions = range(len(word) + 1)
        edits = {
            word[:pos] + char + word[pos + deleted :]
            for pos in positions
            for char in alphabet
            for deleted in (0, 1)
        }
        neighbours[word] = [
            candidate for candidate in edits - {word} if candidate in counts
        ]
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=word,
        )
        forms[word] = (
            most_frequent if counts[most_frequent] >= min_count_ratio * count else None
        )

    def find_root(word: str) -> str:
        return word if forms[word] is None else find_root(forms[word])

    words = sorted(counts)
    return [
        (
            word,
            forms[word],
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word in words
    ]


@cache
def _load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(
    text: str | None, eos_token_id: int, path: str | None = None
) -> list[int]:
    return [
        *_load_tokenizer(resolve_tokenizer_path(path))
        .encode(text or "", add_special_tokens=False)
        .ids,
        eos_token_id,
    ]
