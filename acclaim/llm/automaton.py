"""Cross-parsing texts with the suffix automaton of a sample text (Ziv and Merhav, 1993)."""

import numpy as np

# Terminates a text and pads its last lane. This byte never occurs in valid UTF-8.
PADDING = 0xFF

# Parses that start at different offsets almost always synchronize within this many bytes.
_LEAD_BYTES = 64


class SuffixAutomaton:
    """The minimal suffix automaton of `sample`. Its paths from state 0 correspond exactly to the substrings."""

    def __init__(self, sample: bytes):
        edges = [{}]
        suffix_links = [-1]
        lengths = [0]
        last = 0
        for byte in sample:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while state >= 0 and byte not in edges[state]:
                edges[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = suffix_links[last] = edges[state][byte]
            if lengths[target] > lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                lengths.append(lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][byte] == target:
                    edges[state][byte] = clone
                    state = suffix_links[state]
        self.size = len(sample)
        self.states = len(edges)
        self.alphabet = sorted(edges[0])
        edge_list = [
            (state, byte, target)
            for state, outgoing in enumerate(edges)
            for byte, target in outgoing.items()
        ]
        self.edges = np.array(edge_list, np.int32).reshape(-1, 3)

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the longest matches that start in each column (*lane*) of bytes. Each lane continues the previous one.

        A byte missing from the sample counts as its own phrase. All lanes are parsed speculatively, one row at a time,
        from states predicted from the preceding bytes. Mispredicted lanes are reparsed in order, so counts are exact.
        """
        table, byte_to_column, no_match_entry = self._transitions()
        num_lanes = byte_matrix.shape[1]
        table_view = memoryview(table)

        def parse_all_lanes(
            entries: np.ndarray, rows: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            counts = np.zeros_like(entries)
            for row in rows:
                entries = table.take((entries >> 1) + byte_to_column.take(row))
                counts += entries & 1
            return entries & ~1, counts

        def parse_lane(entry: int, lane: int) -> tuple[int, int]:
            count = 0
            for column in byte_to_column.take(byte_matrix[:, lane]).tolist():
                entry = table_view[(entry >> 1) + column]
                count += entry & 1
            return entry & ~1, count

        start_states = np.full(num_lanes, no_match_entry, np.int32)
        start_states[1:] = parse_all_lanes(
            start_states[1:], byte_matrix[-_LEAD_BYTES:, :-1]
        )[0]
        end_states, phrase_counts = parse_all_lanes(start_states, byte_matrix)
        for lane in (np.flatnonzero(start_states[1:] != end_states[:-1]) + 1).tolist():
            while lane < num_lanes and start_states[lane] != end_states[lane - 1]:
                start_states[lane] = end_states[lane - 1]
                end_states[lane], phrase_counts[lane] = parse_lane(
                    int(start_states[lane]), lane
                )
                lane += 1
        return phrase_counts

    def _transitions(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the dense transition table, the byte-to-column mapping and the entry for the no-match state.

        Each entry is twice the offset of the next state's row, plus 1 if the transition starts a phrase.
        """
        unknown_column, padding_column, width = range(
            len(self.alphabet), len(self.alphabet) + 3
        )
        byte_to_column = np.full(256, unknown_column, np.int64)
        byte_to_column[self.alphabet], byte_to_column[PADDING] = (
            np.arange(unknown_column),
            padding_column,
        )
        sources, symbols, targets = self.edges.T
        no_match_entry = 2 * width * self.states
        restart_row = np.full(width, no_match_entry + 1, np.int32)
        (
            restart_row[byte_to_column[symbols[sources == 0]]],
            restart_row[padding_column],
        ) = (2 * width * targets[sources == 0] + 1, no_match_entry)
        table = np.tile(restart_row, (self.states + 1, 1))
        table[sources, byte_to_column[symbols]] = 2 * width * targets
        return table.ravel(), byte_to_column, no_match_entry
