"""Byte-pair encoding by longest matches, and decoding by an offset table.

A word is encoded from left to right: an Aho-Corasick automaton gives the
longest token at every place, and a token is accepted only if it can stand
beside the one before it, that is if merging would not have joined them
differently. Where no further token fits, the last one is replaced by its
longest prefix that is a token. The result is exactly what repeated merging
gives, in time linear in the word.

Decoding needs no per-token lookup: token texts lie in one buffer with an offset
per id, and a document's ids select and join its slices.

A text is split at ASCII white space first, and a batch encodes each of its
different pieces once. Each text is handled within one task, whole.

Defined results: a null text is encoded as an empty one, to no ids, and decodes
to an empty text; repeated rows give equal rows; an empty table an empty table.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from servicebay.llm.tables import read_corpus

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
WORD_END_SHIFT = 0x1000
# Texts are encoded in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 4 << 20
# Words whose ids a task remembers, and pairs of tokens; beyond it the memory is emptied and filled anew.
REMEMBERED = 1 << 19
# Latin letters with at most one run of ASCII punctuation behind them: two words at most, by any Unicode version.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")


def byte_characters() -> dict[int, str]:
    """The printable characters by which vocabulary files write the 256 bytes."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(others)}


def mark_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + WORD_END_SHIFT)


class PieceEncoder:
    """Splits pieces of text into the vocabulary's words and remembers the ids of each word.

    The words themselves are encoded by the ``tokenizers`` library.
    """

    def __init__(self, path: str):
        self.rules = Tokenizer.from_file(path)
        self.rules.no_truncation()
        self.rules.no_padding()
        self.special = [t.content for t in self.rules.get_added_tokens_decoder().values()]
        self.bytes = byte_characters()
        self.words: dict[str, tuple[int, ...]] = {}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word, written in the vocabulary's characters."""
        return [token.id for token in self.rules.model.tokenize(word)]

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Ids of a piece of text without ASCII white space."""
        plain = PLAIN_WORD.fullmatch(piece)
        if plain:
            first, second = plain.groups()
            first = first.lower()
            if not first.isascii():
                first = first.encode().decode("latin-1").translate(self.bytes)
            return self._known(first) + self._known(second) if second else self._known(first)
        if any(s in piece for s in self.special):
            return tuple(self.rules.encode(piece, add_special_tokens=False).ids)
        split = self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))
        return tuple(i for word, _ in split for i in self._known(word))

    def _known(self, word: str) -> tuple[int, ...]:
        ids = self.words.get(word)
        if ids is None:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            ids = self.words[word] = tuple(self.encode_word(word))
        return ids


class MatchEncoder(PieceEncoder):
    """Encodes words by longest token matches and a table of pairs that can stand side by side.

    The last character of a word is shifted by ``WORD_END_SHIFT``, so that tokens
    that end a word match only there.
    """

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as source:
            model = json.load(source)["model"]
        vocabulary = model["vocab"]
        self.letters = {i: mark_end(t.removesuffix(WORD_END)) if len(t) > len(WORD_END) and t.endswith(WORD_END) else t
                        for t, i in vocabulary.items()}
        self.rank, self.parts = {}, {}
        for rank, (a, b) in enumerate(model["merges"]):
            pair = vocabulary[a], vocabulary[b]
            self.rank[pair] = rank
            self.parts.setdefault(vocabulary[a + b], (rank, *pair))
        # only tokens that merging can make
        self.usable = {t: i for i, t in self.letters.items() if len(t) == 1 or i in self.parts}
        self.longest = ahocorasick.Automaton()
        for token, ident in self.usable.items():
            self.longest.add_word(token, ident)
        self.longest.make_automaton()
        self.prefix: dict[int, int | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}

    def beside(self, left: int, right: int) -> bool:
        """Whether merging leaves a boundary between these two tokens (remembered per pair)."""
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= REMEMBERED:
                self.fits.clear()
            known = self.fits[left, right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        # Undo the merges next to the boundary, latest first. The two tokens that met there would have
        # been joined if their merge came before the next one of either; of equal merges the left one is first.
        next_left = next_right = len(self.rank)
        while True:
            joined = self.rank.get((left, right))
            if joined is not None and joined < next_left and joined <= next_right:
                return False
            a, b = self.parts.get(left), self.parts.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] >= b[0]):
                next_left, left = a[0], a[2]
            else:
                next_right, right = b[0], b[1]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: longest matches from the left, taken back where they cannot stand side by side."""
        word = mark_end(word)
        tokens = [ident for _, ident in self.longest.iter_long(word)]
        fits, letters = self.fits, self.letters
        for k in range(1, len(tokens)):
            known = fits.get((tokens[k - 1], tokens[k]))
            if not (self.beside(tokens[k - 1], tokens[k]) if known is None else known):
                break
        else:
            return tokens
        # the tokens before the first misfit are a start; `at` is where `token` begins
        token, tokens = tokens[k], tokens[:k]
        at, size, closed = sum([len(letters[t]) for t in tokens]), len(word), set()
        while True:
            end = at + len(letters[token])
            if end not in closed and (not tokens or self.beside(tokens[-1], token)):
                tokens.append(token)
                if end == size:
                    return tokens
                at, token = end, next(self.longest.iter_long(word, end))[1]
                continue
            token = self._shorter(token)
            while token is None:
                # nothing fits here: this place is closed, and the token before it must end earlier
                closed.add(at)
                token = tokens.pop()
                at -= len(letters[token])
                token = self._shorter(token)

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of ``token`` (remembered)."""
        if token not in self.prefix:
            text = self.letters[token]
            self.prefix[token] = next((self.usable[text[:k]] for k in range(len(text) - 1, 0, -1)
                                       if text[:k] in self.usable), None)
        return self.prefix[token]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a text column of about ``size`` bytes; a longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def encode_texts(texts: pa.Array, encoder: PieceEncoder) -> tuple[np.ndarray, np.ndarray]:
    """(ids, offsets): the ids of all texts in one array, and where each text's ids begin and end."""
    pieces = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    row_ends = pieces.offsets.to_numpy().astype(np.int64)
    different = pieces.values.dictionary_encode()
    found = [encoder.encode_piece(p) if p else () for p in different.dictionary.to_pylist()]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    flat = np.fromiter((i for ids in found for i in ids), np.int32, int(starts[-1]))
    codes = different.indices.to_numpy()[row_ends[0]:row_ends[-1]] if len(row_ends) else np.zeros(0, np.int32)
    counts = lengths[codes]
    ends = np.concatenate([[0], np.cumsum(counts)])
    take = np.arange(ends[-1]) + np.repeat(starts[codes] - ends[:-1], counts)
    return flat[take], ends[row_ends - row_ends[0]]


def encode(text: Column | str, path: str) -> Column:
    """The token ids of every text (array<int>), by the vocabulary file at ``path``."""
    held: list[PieceEncoder] = []

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(MatchEncoder(path))
        parts = []
        for part in slices(texts):
            ids, offsets = encode_texts(part, held[0])
            parts.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return encoded.asNondeterministic()(text)


def decode(ids: Column | str, path: str) -> Column:
    """The text of every array of ids: the tokens as the vocabulary writes them, joined by one space."""
    held: list[pa.Array] = []

    @F.arrow_udf("string")
    def decoded(arrays: pa.Array) -> pa.Array:
        if not held:
            rules = Tokenizer.from_file(path)
            # one buffer of token texts with an offset per id
            held.append(pa.array([rules.id_to_token(i) for i in range(rules.get_vocab_size())], pa.string()))
        parts = []
        for start in range(0, len(arrays), 500):
            part = arrays.slice(start, 500)
            tokens = held[0].take(part.flatten())
            ends = np.cumsum(np.concatenate([[0], pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False)]))
            parts.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), " "))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return decoded.asNondeterministic()(ids)


def vocabulary_path(folder: str | None = None) -> str:
    """The word vocabulary in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


DIGESTS = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def round_trip(text: Column | str, path: str) -> Column:
    """Encode every text and decode its ids: their number, and digests of the ids and of the decoded text.

    Both steps run in one worker, slice by slice, so that the ids of a batch are never held or moved as a whole.
    """
    held: list[tuple[PieceEncoder, list[str]]] = []

    @F.arrow_udf(DIGESTS)
    def digests(texts: pa.Array) -> pa.Array:
        if not held:
            encoder = MatchEncoder(path)
            held.append((encoder, [encoder.rules.id_to_token(i) for i in range(encoder.rules.get_vocab_size())]))
        encoder, tokens = held[0]
        counts, encoded, decoded = [], [], []
        for part in slices(texts):
            ids, offsets = encode_texts(part, encoder)
            for start, end in zip(offsets[:-1], offsets[1:]):
                own = ids[start:end].tolist()
                counts.append(len(own))
                encoded.append(hashlib.sha256(" ".join(map(str, own)).encode()).hexdigest())
                decoded.append(hashlib.sha256(" ".join([tokens[i] for i in own]).encode()).hexdigest())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                                           pa.array(decoded, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests.asNondeterministic()(text)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode it again: number of ids, and digests of the ids and of the decoded text."""
    docs = read_corpus(spark, root, "documents", "doc_id", "text")
    return docs.select("doc_id", round_trip("text", vocabulary_path()).alias("r")).select("doc_id", "r.*")
