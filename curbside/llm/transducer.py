"""Byte-level BPE encoding with a finite-state transducer, and a streaming UTF-8 decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes
to the same two tokens. This defines a nondeterministic transducer that traverses the token trie
and may end a token wherever it is compatible with the previous one. Subset construction makes it
deterministic: a state is the set of active paths, each with its pending tokens, and a transition
emits the common prefix of all paths. The full transducer would be far too large, so transitions
are built lazily and cached.
"""

from collections.abc import Mapping

# Reset the cache when it exceeds this many transitions, to keep memory usage within 80 MB.
MAX_TRANSITIONS = 250_000
_NO_MERGE = 1 << 32


class MergeTransducer:
    """Single-pass BPE encoder that uses a table of token ranks and never backtracks.

    The active paths of a state are stored as a tree: the lookahead bytes and, for each position
    in them, the length of the token that ends there.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._ids = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
        self._stems = {token[:end] for token in ranks for end in range(len(token))}
        self._forget()

    def _forget(self) -> None:
        self._states = [(b"", (0,))]
        self._numbers = {b"": 0}
        self._final_output = [b""]
        self._transitions: dict[int, tuple[int, bytes]] = {}

    def encode(self, piece: bytes) -> bytes:
        """Encode one piece into token IDs, packed as little-endian unsigned 32-bit integers."""
        if piece in self._ids:
            return self._ids[piece]
        if len(self._transitions) > MAX_TRANSITIONS:
            self._forget()
        get_transition = self._transitions.get
        state = 0
        output = []
        for byte in piece:
            state, emitted = get_transition(state | byte) or self.step(state, byte)
            output.append(emitted)
        output.append(self._final_output[state >> 8])
        return b"".join(output)

    def step(self, state: int, byte: int) -> tuple[int, bytes]:
        """Build and cache a transition, returning the next state and the finalized token IDs.

        State IDs are multiples of 256, starting at 0, so `state | byte` is a unique cache key.
        """
        text, lengths = self._states[state >> 8]
        text += bytes([byte])
        lengths += (self._last_token_length(text, lengths),)
        boundaries = {
            start for start in range(len(text) + 1) if text[start:] in self._stems
        }
        while len(boundaries) > 1:
            furthest = max(boundaries)
            boundaries.remove(furthest)
            boundaries.add(furthest - lengths[furthest])
        prefix_end = boundaries.pop()
        lookahead = text[prefix_end:]
        next_lengths = (0, *lengths[prefix_end + 1 :])
        if lookahead not in self._numbers:
            self._numbers[lookahead] = len(self._states) << 8
            self._states.append((lookahead, next_lengths))
            self._final_output.append(
                self._output(lookahead, next_lengths, len(lookahead))
            )
        transition = self._numbers[lookahead], self._output(text, lengths, prefix_end)
        self._transitions[state | byte] = transition
        return transition

    def _last_token_length(self, text: bytes, lengths: tuple[int, ...]) -> int:
        """Return the length of the final token in the encoding of `text`.

        Exactly one candidate is compatible with its predecessor, so the last needs no check.
        """
        starts = [start for start in range(len(text)) if text[start:] in self._ranks]
        for start in starts[:-1]:
            prev_token = text[start - lengths[start] : start]
            token = text[start:]
            if self._merged(prev_token + token) == (
                [prev_token, token] if prev_token else [token]
            ):
                return len(token)
        return len(text) - starts[-1]

    def _merged(self, text: bytes) -> list[bytes]:
        """Apply standard BPE merges, lowest rank first, to the bytes of one or two tokens."""
        get_rank = self._ranks.get
        parts = [text[i : i + 1] for i in range(len(text))]
        ranks = [get_rank(text[i : i + 2], _NO_MERGE) for i in range(len(text) - 1)]
        while (min_rank := min(ranks, default=_NO_MERGE)) != _NO_MERGE:
            i = ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i:
                ranks[i - 1] = get_rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _output(self, text: bytes, lengths: tuple[int, ...], end: int) -> bytes:
        ids = []
        while end:
            ids.append(self._ids[text[end - lengths[end] : end]])
            end -= lengths[end]
        return b"".join(reversed(ids))


# Well-formed UTF-8 per the Unicode standard, as (state, low byte, high byte, next state).
_UTF8_TRANSITION_RANGES = (
    ("whole", 0x00, 0x7F, "whole"),
    ("whole", 0xC2, 0xDF, "one more"),
    ("whole", 0xE0, 0xE0, "after E0"),
    ("whole", 0xE1, 0xEC, "two more"),
    ("whole", 0xED, 0xED, "after ED"),
    ("whole", 0xEE, 0xEF, "two more"),
    ("whole", 0xF0, 0xF0, "after F0"),
    ("whole", 0xF1, 0xF3, "three more"),
    ("whole", 0xF4, 0xF4, "after F4"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("two more", 0x80, 0xBF, "one more"),
    ("one more", 0x80, 0xBF, "whole"),
)
_UTF8_TRANSITIONS = {
    (state, byte): target
    for state, low, high, target in _UTF8_TRANSITION_RANGES
    for byte in range(low, high + 1)
}


class Utf8StreamDecoder:
    """Incremental UTF-8 decoder that handles characters split across tokens.

    Invalid bytes are replaced with U+FFFD, regardless of chunk boundaries.
    """

    def __init__(self):
        self._unfinished = b""

    def feed(self, data: bytes) -> str:
        """Decode a chunk, buffering any incomplete trailing character."""
        data = self._unfinished + data
        # UTF-8 is self-synchronizing, so the last three bytes determine the automaton's state.
        state, num_pending = "whole", 0
        for byte in data[-3:]:
            if (state, byte) not in _UTF8_TRANSITIONS:
                state, num_pending = "whole", 0
            state = _UTF8_TRANSITIONS.get((state, byte), "whole")
            num_pending = 0 if state == "whole" else num_pending + 1
        end = len(data) - num_pending
        self._unfinished = data[end:]
        return data[:end].decode(errors="replace")

    def close(self) -> str:
        """Reset the decoder for reuse, returning U+FFFD if an incomplete character was buffered."""
        pending, self._unfinished = self._unfinished, b""
        return "\N{REPLACEMENT CHARACTER}" if pending else ""
