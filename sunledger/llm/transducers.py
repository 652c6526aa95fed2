"""Byte-pair encoding (BPE) as a streaming transducer, and decoding as an incremental state machine.

A merge list needs only a bounded lookahead (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023):
later bytes can change an earlier token only through a chain of merges with increasing ranks.
"""

import codecs
import itertools
from collections.abc import Iterator, Mapping, Sequence

_NO_MERGE = 2**31


class MergeList:
    """Ranked BPE merges over token ids, with an upper bound on the lookahead they require.

    ``settled_after[token]`` is the number of bytes, counted from the token's start, needed to know it is final.
    A merge applies only if its right token follows, so it needs the left token's length plus the right token's
    lookahead. The same bytes determine whether the left token stays unmerged.
    """

    def __init__(
        self, vocabulary: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]
    ) -> None:
        self._byte_ids = [vocabulary[bytes([value])] for value in range(256)]
        self._ranks: dict[tuple[int, int], int] = {}
        self._results: list[int] = []
        self.settled_after = lookaheads = dict.fromkeys(self._byte_ids, 1)
        for rank, (left_bytes, right_bytes) in enumerate(merges):
            left = vocabulary[left_bytes]
            right = vocabulary[right_bytes]
            merged = vocabulary[left_bytes + right_bytes]
            if (
                left not in lookaheads
                or right not in lookaheads
                or merged in lookaheads
            ):
                raise ValueError(
                    f"merge {rank} must make a new token out of two earlier ones"
                )
            lookaheads[left] = lookaheads[merged] = max(
                lookaheads[left], len(left_bytes) + lookaheads[right]
            )
            self._ranks[left, right] = rank
            self._results.append(merged)
        self.lengths = {
            token: len(token_bytes) for token_bytes, token in vocabulary.items()
        }
        self.lookahead = max(lookaheads.values())

    def apply(self, data: bytes) -> list[int]:
        """Encode a short byte string, treating it as the complete input."""
        get_rank = self._ranks.get
        tokens = [self._byte_ids[value] for value in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in itertools.pairwise(tokens)]
        while ranks and (rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(rank)
            del ranks[index], tokens[index]
            tokens[index] = merged = self._results[rank]
            if index:
                ranks[index - 1] = get_rank((tokens[index - 1], merged), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((merged, tokens[index + 1]), _NO_MERGE)
        return tokens


class StreamEncoder:
    """Incremental BPE encoder whose buffer never exceeds three times the lookahead."""

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self.held = b""

    def feed(self, data: bytes) -> Iterator[int]:
        """Consume more bytes and yield the tokens that later input cannot change."""
        merges = self._merges
        for start in range(0, len(data), merges.lookahead):
            self.held += data[start : start + merges.lookahead]
            if len(self.held) >= 2 * merges.lookahead:
                for token in merges.apply(self.held):
                    if len(self.held) < merges.settled_after[token]:
                        break
                    self.held = self.held[merges.lengths[token] :]
                    yield token

    def flush(self) -> list[int]:
        """Encode and clear the buffered bytes. No merge crosses a flush boundary."""
        buffered, self.held = self.held, b""
        return self._merges.apply(buffered)


class StreamDecoder:
    """Incremental UTF-8 decoder for token bytes. It buffers only an incomplete trailing character.

    Invalid bytes are replaced with U+FFFD, exactly as if the whole input had been decoded at once.
    """

    def __init__(self) -> None:
        self.pending = b""

    def feed(self, data: bytes) -> str:
        """Consume more bytes and return the complete characters."""
        data = self.pending + data
        text, n_consumed = codecs.utf_8_decode(data, "replace", False)
        self.pending = data[n_consumed:]
        return text

    def flush(self) -> str:
        """Finish decoding, replacing any incomplete trailing character with U+FFFD."""
        pending, self.pending = self.pending, b""
        return pending.decode("utf-8", "replace")
