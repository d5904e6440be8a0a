"""Byte-level BPE by a finite-state transducer, and streaming decoding.

The transducer reads a word byte by byte. Its state is the set of tokens that may have
begun and not yet ended; their lengths tell where they began. Of the
tokens that end at one place merging allows only one, behind the token that ends where
it begins, so one way leads back from every place. Tokens that all ways share are
emitted while reading; none waits for more bytes than a few of the longest tokens have.
States and moves are worked out when a text first needs them and then kept.

Whether two tokens can stand side by side is found by merging both of them in step
and watching whether their touching parts would be joined first.

Decoding is streaming too: ids may arrive in any portions, and a character is given
out when its last byte is there.

Defined results: a null text is encoded as an empty one, to no ids; repeated rows
give equal rows; an empty table gives an empty table. A text is handled whole, within
one task, in time proportional to its length.
"""

from __future__ import annotations

import base64
import hashlib
import math
import os
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.bpe import slices
from servicebay.llm.tables import read_corpus
from servicebay.llm.workers import collect_rarely

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are split into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# For how many pairs of tokens a task keeps whether they can stand side by side. Beyond it the memory is filled anew.
PAIRS = 1 << 20
# Ids must be below 2 to this power.
ID_BITS = 24
# Places held before shared tokens are emitted.
LOOKAHEAD = 512
# Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 8 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file (base64 text and rank on every line)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Reads bytes and emits the tokens that merging by rank would leave.

    ``ranks`` must hold all 256 single bytes. Tokens that merging never makes are not used.
    """

    def __init__(self, ranks: dict[bytes, int], limit: int = PAIRS):
        self.ranks, self.limit = ranks, limit
        self.bytes = {rank: token for token, rank in ranks.items()}
        # the beginnings of tokens as a tree: where each byte leads, whether it goes on, and the token that ends there
        self.grown: dict[int, int] = {}
        self.goes_on, self.ends, self.lengths = [True], [None], [0]
        for token, rank in ranks.items():
            node = 0
            for length, byte in enumerate(token, 1):
                self.goes_on[node] = True
                after = self.grown.get(node << 8 | byte)
                if after is None:
                    after = self.grown[node << 8 | byte] = len(self.ends)
                    self.goes_on.append(False)
                    self.ends.append(None)
                    self.lengths.append(length)
                node = after
            self.ends[node] = rank
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.fits: dict[int, bool] = {}
        # a state: the begun tokens, the longest first, and 0 for one that begins here
        self.states, self.numbers = [(0,)], {(0,): 0}
        self.moves: dict[int, tuple[int, tuple[tuple[int, int], ...], int]] = {}

    def encode(self, word: bytes) -> list[int]:
        out: list[int] = []
        # the token that ends at each place since the last emitted one, and the state there
        tokens, states = [-1], [0]
        for start in range(0, len(word), LOOKAHEAD):
            self._read(word[start:start + LOOKAHEAD], tokens, states)
            tokens, states = self._emit(out, tokens, states[-1]), states[-1:]
        return out + self._way_back(tokens, len(tokens) - 1)

    def encode_sorted(self, words: Iterable[bytes]) -> Iterator[list[int]]:
        """The ids of sorted words; what a word shares with the one before it is not read again."""
        tokens, states, before = [-1], [0], b""
        for word in words:
            if len(word) > LOOKAHEAD:
                yield self.encode(word)
                continue
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del tokens[shared + 1:], states[shared + 1:]
            self._read(word[shared:], tokens, states)
            before = word
            yield self._way_back(tokens, len(word))

    def _read(self, data: bytes, tokens: list[int], states: list[int]) -> None:
        if len(self.fits) > self.limit:
            self.fits.clear()
        state, moves, fits = states[-1], self.moves, self.fits
        for byte in data:
            move = moves.get(state << 8 | byte)
            if move is None:
                move = self._move(state, byte)
            state, ending, token = move
            for length, longer in ending:
                before = tokens[-length]
                fit = fits.get(before << ID_BITS | longer)
                if fit is None:
                    fit = fits[before << ID_BITS | longer] = before < 0 or self.stay_apart(before, longer)
                if fit:
                    token = longer
                    break
            tokens.append(token)
            states.append(state)

    def _way_back(self, tokens: list[int], place: int) -> list[int]:
        """The tokens that lead to ``place``."""
        found = []
        while place:
            found.append(tokens[place])
            place -= len(self.bytes[tokens[place]])
        return found[::-1]

    def _emit(self, out: list[int], tokens: list[int], state: int) -> list[int]:
        """Emit what all ways share, and keep the places behind it."""
        ways = {len(tokens) - 1 - self.lengths[begun] for begun in self.states[state]}
        while len(ways) > 1:
            last = max(ways)
            ways.remove(last)
            ways.add(last - len(self.bytes[tokens[last]]))
        shared, = ways
        out += self._way_back(tokens, shared)
        return tokens[shared:]

    def _move(self, state: int, byte: int) -> tuple[int, tuple[tuple[int, int], ...], int]:
        """The next state, the longer tokens that can end here with their lengths, and the shortest, for want of these."""
        after, ending = [], []
        for begun in self.states[state]:
            grown = self.grown.get(begun << 8 | byte)
            if grown is not None:
                if self.goes_on[grown]:
                    after.append(grown)
                token = self.ends[grown]
                if token is not None and self._edges(token):
                    ending.append((self.lengths[grown], token))
        after = (*after, 0)
        number = self.numbers.get(after)
        if number is None:
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
        move = self.moves[state << 8 | byte] = number, tuple(ending[:-1]), ending[-1][1]
        return move

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between two tokens that stand side by side."""
        ends, starts = self._edges(left)[1], self._edges(right)[0]
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = ends[i], starts[j]
            joined = self.ranks.get(a + b)
            if joined is not None and joined < a_until and joined <= b_until:
                return False
            if a_until <= b_until:  # of equal merges the left one comes first
                if a_until == math.inf:
                    return True
                i += 1
            else:
                j += 1

    def _edges(self, token: int) -> tuple[list, list] | None:
        """The first and the last part of a token while it is merged, each with the rank that ends it."""
        if token not in self.edges:
            parts = [bytes((b,)) for b in self.bytes[token]]
            first, last = [], []
            while len(parts) > 1:
                rank, k = min((self.ranks.get(parts[k] + parts[k + 1], math.inf), k) for k in range(len(parts) - 1))
                if rank == math.inf:
                    break
                if k == 0:
                    first.append((parts[0], rank))
                if k == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            whole = (parts[0], math.inf)
            self.edges[token] = ([*first, whole], [*last, whole]) if len(parts) == 1 else None
        return self.edges[token]


class Encoder:
    """Ids of whole texts, which are split into words first."""

    def __init__(self, path: str, split: str = SPLIT):
        self.transducer = MergeTransducer(read_ranks(path))
        self.split = regex.compile(split)

    def encode(self, texts: list[str | None]) -> Iterator[list[int]]:
        """The ids of every text. The texts' different words are put through the transducer in order, each once."""
        split = [self.split.findall(text) if text else [] for text in texts]
        words = sorted(set(chain.from_iterable(split)))
        known = dict(zip(words, self.transducer.encode_sorted([word.encode() for word in words])))
        for found in split:
            yield list(chain.from_iterable([known[word] for word in found]))


def read_characters(held: bytes, data: bytes) -> tuple[str, bytes]:
    """(the characters complete by now, the bytes of one begun) after ``held``, itself a begun character.

    Bytes that cannot go on to a character give one replacement character per begun one.
    """
    text, begun, left, low, high = [], bytearray(), 0, 0x80, 0xBF
    for byte in held + data:
        if left and not low <= byte <= high:
            text.append("�")
            begun, left = bytearray(), 0
        if left:
            begun.append(byte)
            left, low, high = left - 1, 0x80, 0xBF
        elif byte < 0x80:
            text.append(chr(byte))
            continue
        elif 0xC2 <= byte <= 0xF4:
            begun = bytearray((byte,))
            left = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            # no overlong forms, no surrogates, nothing above the last code point
            low = {0xE0: 0xA0, 0xF0: 0x90}.get(byte, 0x80)
            high = {0xED: 0x9F, 0xF4: 0x8F}.get(byte, 0xBF)
            continue
        else:
            text.append("�")
            continue
        if not left:
            text.append(begun.decode())
            begun = bytearray()
    return "".join(text), bytes(begun)


class StreamDecoder:
    """Turns ids into text while they arrive; moves between begun characters are kept per token."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens, self.held = tokens, b""
        self.moves: dict[bytes, dict[int, tuple[str, bytes]]] = {b"": {}}

    def feed(self, ids: Iterable[int]) -> Iterator[str]:
        """The text that each further id completes."""
        held, moves = self.held, self.moves[self.held]
        for token in ids:
            move = moves.get(token)
            if move is None:
                move = moves[token] = read_characters(held, self.tokens[token])
            text, after = move
            if after != held:
                held = self.held = after
                moves = self.moves.setdefault(held, {})
            yield text

    def finish(self) -> str:
        """End the text; a character left incomplete becomes a replacement character."""
        held, self.held = self.held, b""
        return "�" if held else ""

    def decode(self, ids: Iterable[int]) -> str:
        return "".join(self.feed(ids)) + self.finish()


def encode(text: Column | str, path: str) -> Column:
    """The token ids of every text (array<int>), by the rank file at ``path``."""
    held: list[Encoder] = []

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        if not held:
            collect_rarely()
            held.append(Encoder(path))
        return pa.array([ids for part in slices(texts, SLICE_BYTES) for ids in held[0].encode(part.to_pylist())],
                        pa.list_(pa.int32()))

    return encoded.asNondeterministic()(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of every array of ids (null: empty)."""
    held: list[StreamDecoder] = []

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        if not held:
            held.append(StreamDecoder({i: t for t, i in read_ranks(path).items()}))
        return pa.array([held[0].decode(a.as_py() or ()) for a in arrays], pa.string())

    return decoded.asNondeterministic()(ids)


ROUND_TRIP = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def round_trip(text: Column | str, path: str) -> Column:
    """Encode every text and decode its ids: their number, and digests of the ids and of the decoded text.

    Both steps run in one worker, text by text, so that no ids of a whole batch are held or moved.
    """
    held: list[tuple[Encoder, StreamDecoder]] = []

    @F.arrow_udf(ROUND_TRIP)
    def digests(texts: pa.Array) -> pa.Array:
        if not held:
            collect_rarely()
            encoder = Encoder(path)
            held.append((encoder, StreamDecoder(encoder.transducer.bytes)))
        encoder, decoder = held[0]
        rows = []
        for part in slices(texts, SLICE_BYTES):
            for ids in encoder.encode(part.to_pylist()):
                rows.append((len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(decoder.decode(ids).encode()).hexdigest()))
        counts, encoded, decoded = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests.asNondeterministic()(text)


def round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level ids of every document, checked by decoding: count and digests per document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return docs.select("doc_id", round_trip("text", path).alias("r")).select("doc_id", "r.*")
