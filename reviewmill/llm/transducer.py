"""Byte-level BPE as a finite-state transducer, plus a UTF-8 state machine for streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to
itself (Berglund, Martens & van der Merwe 2024). A nondeterministic automaton can therefore encode
by walking the token trie and ending a token wherever it is compatible with the previous one.
"""

import marshal
from array import array
from collections.abc import Iterable, Mapping
from itertools import pairwise

# The pending tokens (complete but not yet emitted) and the byte prefix of the current token.
Hypothesis = tuple[tuple[int, ...], bytes]

MAX_TRANSITIONS = 2**18
# Prime, so that token pairs are distributed evenly across the cache slots.
PAIR_SLOTS = 2**19 - 1
END = 256
NUM_SYMBOLS = END + 1
# This format version serialises equal values identically, regardless of object identity.
MARSHAL_VERSION = 2

# Well-formed UTF-8 sequences: lead byte range, second byte range and sequence length.
UTF8_SEQUENCES = (
    (0xC2, 0xDF, 0x80, 0xBF, 2),
    (0xE0, 0xE0, 0xA0, 0xBF, 3),
    (0xE1, 0xEC, 0x80, 0xBF, 3),
    (0xED, 0xED, 0x80, 0x9F, 3),
    (0xEE, 0xEF, 0x80, 0xBF, 3),
    (0xF0, 0xF0, 0x90, 0xBF, 4),
    (0xF1, 0xF3, 0x80, 0xBF, 4),
    (0xF4, 0xF4, 0x80, 0x8F, 4),
)
# A state is the number of continuation bytes remaining and the valid range of the next byte.
UTF8_INITIAL_STATE = (0, 0x80, 0xBF)
UTF8_STATE_BY_LEAD_BYTE = {
    byte: (length - 1, low, high)
    for lead_low, lead_high, low, high, length in UTF8_SEQUENCES
    for byte in range(lead_low, lead_high + 1)
}
REPLACEMENT_CHAR_BYTES = "\ufffd".encode()


class Transducer:
    """A BPE encoder that needs one table lookup per byte, regardless of input length.

    A state is the set of viable hypotheses. A token is emitted as soon as all of them start with
    it, so the lookahead depends on the vocabulary and not on the input. States and transitions are
    built lazily and cached, and the cache is cleared once it exceeds ``MAX_TRANSITIONS``.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"A byte-level vocabulary needs all bytes, but lacks {missing}"
            )
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._prefixes = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self._id_count = max(self._tokens) + 1
        self._verdicts = array("q", [-1]) * PAIR_SLOTS
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode a piece as packed 32-bit token ids. A piece in the vocabulary is never split."""
        if piece in self._ranks:
            return array("i", [self._ranks[piece]]).tobytes()
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        transitions = self._transitions
        state = 0
        output = bytearray()
        for symbol in (*piece, END):
            state, emitted = transitions.get(state + symbol) or self._determinise(
                state, symbol
            )
            output += emitted
        return bytes(output)

    def lookahead(self) -> int:
        """Return the maximum number of bytes read but not yet emitted in any cached state."""
        return max(
            sum(len(self._tokens[token]) for token in pending) + len(prefix)
            for (pending, prefix), *_ in map(marshal.loads, self._guesses)
        )

    def _forget(self) -> None:
        """Reset the state and transition caches.

        State ids are multiples of ``NUM_SYMBOLS``, so ``state + symbol`` identifies a transition.
        Hypotheses are stored marshalled, which uses a fifth of the memory of tuples.
        """
        self._guesses = [marshal.dumps([((), b"")], MARSHAL_VERSION)]
        self._states = {self._guesses[0]: 0}
        self._transitions: dict[int, tuple[int, bytes]] = {END: (0, b"")}

    def _determinise(self, state: int, symbol: int) -> tuple[int, bytes]:
        hypotheses, next_state = marshal.loads(self._guesses[state // NUM_SYMBOLS]), 0
        emitted = self._closed(hypotheses)
        if symbol != END:
            byte = bytes([symbol])
            extended = [
                (pending, prefix + byte) for pending, prefix in hypotheses if prefix
            ]
            hypotheses = [hyp for hyp in extended if hyp[1] in self._prefixes] + [
                (emitted, byte)
            ]
            for pending, _ in hypotheses:
                while pending[: len(emitted)] != emitted:
                    emitted = emitted[:-1]
            next_state = self._state_of(
                [(pending[len(emitted) :], prefix) for pending, prefix in hypotheses]
            )
        transition = self._transitions[state + symbol] = (
            next_state,
            array("i", emitted).tobytes(),
        )
        return transition

    def _state_of(self, hypotheses: list[Hypothesis]) -> int:
        if (key := marshal.dumps(hypotheses, MARSHAL_VERSION)) not in self._states:
            self._states[key] = len(self._guesses) * NUM_SYMBOLS
            self._guesses.append(key)
        return self._states[key]

    def _closed(self, hypotheses: Iterable[Hypothesis]) -> tuple[int, ...]:
        """Return the tokens of the only hypothesis that can end here, as encodings are unique."""
        for pending, prefix in hypotheses:
            token = self._ranks.get(prefix)
            if token is not None and self._may_follow(pending, token):
                return (*pending, token)
        return ()

    def _may_follow(self, pending: tuple[int, ...], token: int) -> bool:
        """Check whether ``token`` is compatible with the last pending token.

        Uses a direct-mapped cache: each slot holds its latest pair, with the result in the low bit.
        """
        pair_key = (pending[-1] + 1) * self._id_count + token if pending else token
        entry = self._verdicts[slot := pair_key % PAIR_SLOTS]
        if entry >> 1 != pair_key:
            entry = pair_key << 1 | self._survives_merging(*pending[-1:], token)
            self._verdicts[slot] = entry
        return entry & 1 == 1

    def _survives_merging(self, *tokens: int) -> bool:
        """Check whether BPE merging of the tokens' bytes, lowest rank first, reproduces them."""
        expected = [self._tokens[token] for token in tokens]
        ranks = self._ranks
        parts = [bytes([byte]) for token in expected for byte in token]
        while merges := [
            (ranks[merged], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if (merged := left + right) in ranks
        ]:
            _, index = min(merges)
            parts[index] += parts.pop(index + 1)
        return parts == expected


class StreamDecoder:
    """Incrementally decodes token ids to text, buffering incomplete UTF-8 sequences.

    Unknown ids and invalid UTF-8 decode to U+FFFD.
    """

    def __init__(self, tokens: Mapping[int, bytes]):
        self._tokens = tokens
        self._held = b""

    def push(self, ids: Iterable[int]) -> str:
        return self.push_bytes(
            b"".join(self._tokens.get(token, REPLACEMENT_CHAR_BYTES) for token in ids)
        )

    def push_bytes(self, data: bytes) -> str:
        """Decode complete characters and buffer any incomplete trailing sequence.

        UTF-8 is self-synchronising, so the state machine only needs to scan the last three bytes.
        """
        data = self._held + data
        (n_remaining, low, high), n_buffered = UTF8_INITIAL_STATE, 0
        for byte in data[-3:]:
            if n_remaining and low <= byte <= high:
                n_remaining, low, high, n_buffered = (
                    n_remaining - 1,
                    *UTF8_INITIAL_STATE[1:],
                    n_buffered + 1,
                )
            else:
                (n_remaining, low, high), n_buffered = (
                    UTF8_STATE_BY_LEAD_BYTE.get(byte, UTF8_INITIAL_STATE),
                    1,
                )
        n_complete = len(data) - n_buffered if n_remaining else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for the next stream."""
        buffered, self._held = self._held, b""
        return buffered.decode(errors="replace")
