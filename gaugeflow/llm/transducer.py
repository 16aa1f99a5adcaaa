"""A SentencePiece BPE vocabulary compiled into a deterministic token-counting transducer.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair is
compatible, meaning that no merge across their boundary takes priority (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Every prefix of a text therefore ends in exactly one piece,
and a state only needs to track that piece and the partial matches of longer ones. Each transition
stores the change in the prefix's token count, which can be negative when pieces merge.

Any corpus visits only a small part of the full automaton. As in a regex engine's lazy DFA, each
transition is compiled on first use and cached in a lookup table.
"""

import sys
from collections import defaultdict
from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

START_STATE = 0

# Symbols 0 to 4 are reserved for characters that never merge. The symbol's value is its token
# count: 0 for padding, 1 for a standalone piece, or one fallback token per UTF-8 byte.
PADDING_SYMBOL = 0
_NUM_RESERVED_SYMBOLS = 5

_SPACE_MARKER = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max - 1

# A table entry packs the biased token count into this many low bits, and the next state above them.
_COUNT_BITS = 8
_COUNT_BIAS = 2 ** (_COUNT_BITS - 1)

# A partial match: the prefix read so far, a bitmask of the remaining candidate pieces with that
# prefix, and the token count at the start of the match relative to the current count.
_PartialToken = tuple[str, int, int]
_State = tuple[str, tuple[_PartialToken, ...]]


class Vocabulary:
    """The sorted pieces that BPE can produce, and the valid successors of each."""

    def __init__(self, scores: dict[str, float]):
        score_ranks = {
            score: rank for rank, score in enumerate(sorted(set(scores.values()))[::-1])
        }
        self._rank = {
            piece: score_ranks[scores[piece]] if piece[1:] else -1 for piece in scores
        }
        self._halves = {
            piece: pair for piece in scores if (pair := self._last_merge(piece))
        }
        self.pieces = sorted(
            piece for piece in scores if piece in self._halves or not piece[1:]
        )
        self._index = {piece: index for index, piece in enumerate(self.pieces)}

        self.ranges = {"": (0, len(self.pieces))}
        self._partners = defaultdict(list)
        for index, piece in enumerate(self.pieces):
            for split_index in range(1, len(piece) + 1):
                prefix = piece[:split_index]
                suffix = piece[split_index:]
                self.ranges[prefix] = (self.ranges.get(prefix, (index,))[0], index + 1)
                if prefix in self._index and suffix in self._index:
                    self._partners[prefix].append((suffix, self._rank[piece]))

        left_edges = [
            (index, self._index[part], merge_rank)
            for index, piece in enumerate(self.pieces)
            for part, merge_rank in self._edge(piece, side=0)
        ]
        self._owner, self._left_part, self._left_until = np.array(left_edges).T.copy()
        self._followers = {"": 2 ** len(self.pieces) - 1}

    def followers(self, piece: str) -> int:
        """Return a bitmask of the pieces that can follow ``piece``."""
        if piece not in self._followers:
            boundary_ranks = np.full(len(self.pieces), _NO_MERGE_RANK + 1)
            for part, merge_rank in self._edge(piece, side=1):
                for right_part, rank in self._partners[part]:
                    if max(rank, self._rank[right_part]) < merge_rank:
                        index = self._index[right_part]
                        boundary_ranks[index] = min(
                            boundary_ranks[index], max(rank, self._rank[part])
                        )
            allowed = np.ones(len(self.pieces), bool)
            allowed[
                self._owner[boundary_ranks[self._left_part] <= self._left_until]
            ] = False
            mask_bytes = np.packbits(allowed, bitorder="little").tobytes()
            self._followers[piece] = int.from_bytes(mask_bytes, "little")
        return self._followers[piece]

    def _edge(self, piece: str, side: int) -> list[tuple[str, int]]:
        """Return each part along one side of a piece's merge tree, with its parent's merge rank."""
        parts = [(piece, _NO_MERGE_RANK)]
        while piece in self._halves:
            parts.append((self._halves[piece][side], self._rank[piece]))
            piece = self._halves[piece][side]
        return parts

    def _last_merge(self, piece: str) -> tuple[str, str] | None:
        """Return the final pair that BPE merges into ``piece``, or None if there is none."""
        parts, last_pair, ranks = list(piece), None, []
        while len(parts) > 1:
            pair_ranks = [
                self._rank.get(left + right, _NO_MERGE_RANK)
                for left, right in pairwise(parts)
            ]
            ranks.append(min(pair_ranks))
            if ranks[-1] == _NO_MERGE_RANK:
                return None
            merge_index = pair_ranks.index(ranks[-1])
            last_pair = (parts[merge_index], parts[merge_index + 1])
            parts[merge_index : merge_index + 2] = ["".join(last_pair)]
        if ranks != sorted(ranks):
            raise ValueError(
                f"not a BPE vocabulary: {piece!r} outranks one of its own parts"
            )
        return last_pair


class Transducer:
    """Counts tokens for a BPE model that has byte fallback and does not normalise its input."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self.text_prefix = text_prefix(processor)
        special_token_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        self._vocabulary = Vocabulary(
            {
                processor.id_to_piece(index): processor.get_score(index)
                for index in range(processor.get_piece_size())
                if not any(check(index) for check in special_token_checks)
            }
        )
        pieces = self._vocabulary.pieces
        self._letters = sorted(
            {char for piece in pieces if piece[1:] for char in piece}
        )

        utf8_limits = [0, 0x80, 0x800, 0x10000, sys.maxunicode + 1]
        self._symbol = np.repeat(
            np.arange(1, _NUM_RESERVED_SYMBOLS, dtype=np.uint16), np.diff(utf8_limits)
        )
        self._symbol[[ord(piece) for piece in pieces if not piece[1:]]] = 1
        self._symbol[list(map(ord, self._letters))] = (
            np.arange(len(self._letters)) + _NUM_RESERVED_SYMBOLS
        )
        self._symbol[ord(" ")] = self._symbol[ord(_SPACE_MARKER)]
        self._width = len(self._letters) + _NUM_RESERVED_SYMBOLS
        self.forget()

    @property
    def table_bytes(self) -> int:
        """The size in bytes of the transition table rows for the states discovered so far."""
        return len(self._states) * self._width * self._table.itemsize

    def forget(self) -> None:
        """Clear the transition cache. This invalidates all state ids except ``START_STATE``."""
        self._states: list[_State] = [("", ())]
        self._numbers = {self._states[START_STATE]: START_STATE}
        self._table = np.zeros(self._width, np.uint32)

    def symbols(self, text: str) -> np.ndarray:
        """Map each character of ``text`` to its input symbol."""
        return self._symbol.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the rows of ``chunks`` from ``states`` in lockstep. Return end states and counts."""
        counts = np.full(len(states), -_COUNT_BIAS * chunks.shape[1])
        for symbols in np.ascontiguousarray(chunks.T):
            table_indices = states * self._width + symbols
            entries = self._table.take(table_indices)
            if not entries.all():
                for table_index in np.unique(table_indices[entries == 0]).tolist():
                    self._compile(table_index)
                entries = self._table.take(table_indices)
            counts += entries & (2**_COUNT_BITS - 1)
            states = (entries >> _COUNT_BITS).astype(np.int64)
        return states, counts

    def _compile(self, table_index: int) -> None:
        state_id, symbol = divmod(table_index, self._width)
        if symbol < _NUM_RESERVED_SYMBOLS:
            state, delta = self._states[START_STATE], symbol
        else:
            state, delta = self._step(
                self._states[state_id], self._letters[symbol - _NUM_RESERVED_SYMBOLS]
            )
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            if len(self._states) * self._width > len(self._table):
                self._table.resize(
                    (len(self._states) + 4096) * self._width, refcheck=False
                )
        self._table[table_index] = (
            (self._numbers[state] << _COUNT_BITS) + delta + _COUNT_BIAS
        )

    def _step(self, state: _State, char: str) -> tuple[_State, int]:
        vocabulary = self._vocabulary
        last_piece, partial_tokens = state
        next_partials, delta = [], 0
        for prefix, mask, count in (
            *partial_tokens,
            ("", vocabulary.followers(last_piece), 0),
        ):
            next_prefix = prefix + char
            if next_prefix not in vocabulary.ranges:
                continue
            start, end = vocabulary.ranges[next_prefix]
            mask = (mask >> (start - vocabulary.ranges[prefix][0])) & ~(
                -1 << (end - start)
            )
            if mask & 1 and vocabulary.pieces[start] == next_prefix:
                last_piece, delta, mask = vocabulary.pieces[start], count + 1, mask - 1
            if mask:
                next_partials.append((sys.intern(next_prefix), mask, count))
        rebased = tuple(
            (prefix, bits, count - delta) for prefix, bits, count in next_partials
        )
        return (last_piece, rebased), delta


def text_prefix(processor: SentencePieceProcessor) -> str:
    """Return the prefix the model adds to every text. Raise if it otherwise alters its input."""
    probe = "  Ａ\tﬁ  A\U0010fffd "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError(
            "the model must have byte fallback and leave its input unnormalised"
        )
    return processor.normalize("a").removesuffix("a")
