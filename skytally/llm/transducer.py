"""Byte-pair encoding (BPE) as a lazily determinised finite-state transducer.

The nondeterministic transducer tracks candidate start offsets for the current token. A candidate
stays valid while the bytes from its offset form a token prefix, and its delayed output is the
encoding of the preceding bytes. Merges never cross token boundaries, so the common prefix of all
candidate outputs is final and can be emitted. The remaining pending bytes form the deterministic
state, and the merge rules bound their length (Berglund and van der Merwe, "Formalizing BPE
tokenization", NCMA 2023).
"""

from collections.abc import Iterable, Mapping
from functools import cached_property
from itertools import pairwise
from math import inf
from os.path import commonprefix

# Each state has one arc per byte value plus an end-of-piece arc. Its id is its first arc's index.
_END_SYMBOL = 256
_ARCS_PER_STATE = 257
_START_STATE = 0

Tokens = tuple[int, ...]


class MergeTransducer:
    """Encodes text pieces into BPE token ids one byte at a time, using the merge `ranks`.

    Arcs are computed on first use and cached. The cache is cleared when it would exceed `max_arcs`,
    which bounds memory usage without affecting the output.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_arcs: int = 750_000) -> None:
        if not all(bytes([byte]) in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._ranks, self._max_arcs = ranks, max_arcs
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def run(self, pieces: Iterable[bytes]) -> list[int]:
        """Encode `pieces` and return their concatenated token ids."""
        token_ids = []
        arcs = self._arcs
        state = _START_STATE
        for piece in pieces:
            for symbol in (*piece, _END_SYMBOL):
                try:
                    state, emitted = arcs[state + symbol]
                except KeyError:
                    state, emitted = self._add_arc(state, symbol)
                token_ids += emitted
        return token_ids

    def longest_delay(self) -> int:
        """Return the maximum number of pending bytes in any cached state."""
        return max(len(pending) for pending, _ in self._states)

    @cached_property
    def _beginnings(self) -> set[bytes]:
        return {
            token[:end] for token in self._ranks for end in range(1, len(token) + 1)
        }

    def _forget(self) -> None:
        self._arcs.clear()
        self._states: list[tuple[bytes, bool]] = []
        self._names: dict[tuple[bytes, bool], int] = {}
        self._encodings: dict[bytes, Tokens] = {b"": ()}
        self._state(b"", True)

    def _state(self, pending: bytes, is_whole_piece: bool) -> int:
        """Get or create the state id for the `pending` bytes.

        `is_whole_piece` is true if they cover everything read so far from the current piece.
        """
        key = (pending, is_whole_piece)
        if key not in self._names:
            self._names[key] = len(self._states) * _ARCS_PER_STATE
            self._states.append(key)
        return self._names[key]

    def _add_arc(self, state: int, symbol: int) -> tuple[int, Tokens]:
        pending, is_whole_piece = self._states[state // _ARCS_PER_STATE]
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._state(pending, is_whole_piece)
        if symbol == _END_SYMBOL:
            # A piece in the vocabulary is emitted as one token, even if no merges produce it.
            is_token = is_whole_piece and pending in self._ranks
            arc = _START_STATE, (
                (self._ranks[pending],) if is_token else self._merged(pending)
            )
        else:
            buffer = pending + bytes([symbol])
            prefixes = self._beginnings
            candidate_starts = [
                start for start in range(len(buffer)) if buffer[start:] in prefixes
            ]
            emitted = commonprefix(
                [self._merged(buffer[:start]) for start in candidate_starts]
            )
            consumed_bytes = sum(map(self._lengths.get, emitted))
            arc = (
                self._state(buffer[consumed_bytes:], is_whole_piece and not emitted),
                emitted,
            )
        self._arcs[state + symbol] = arc
        return arc

    def _merged(self, text: bytes) -> Tokens:
        """Encode `text` by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        if text not in self._encodings:
            get_rank = self._ranks.get
            parts = [text[index : index + 1] for index in range(len(text))]
            while len(parts) > 1:
                pair_ranks = [
                    get_rank(left + right, inf) for left, right in pairwise(parts)
                ]
                index = pair_ranks.index(min(pair_ranks))
                if pair_ranks[index] == inf:
                    break
                parts[index] += parts.pop(index + 1)
            self._encodings[text] = tuple(map(get_rank, parts))
        return self._encodings[text]
