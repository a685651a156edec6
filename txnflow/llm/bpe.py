"""Vectorized byte-pair encoding (BPE) and decoding of columns.

The symbols of all uncached words in a batch are stored in one flat array. Each round finds every
word's lowest-ranked pair by binary search over the sorted pair keys and merges them all at once.
Results match the `tokenizers` library. No shuffle is required.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, sha2

from txnflow.llm.corpus import read_documents
from txnflow.llm.ragged import RaggedArray, iter_batch_slices, concat_ragged
from txnflow.llm.text_batches import map_text_chunks
from txnflow.llm.word_splitting import WordSplitter, to_utf8

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Per-task limits on batch size and on the number of encoded words cached across batches.
BATCH_BYTES = 1 << 20
BATCH_TOKENS = 1 << 18
REMEMBERED_WORDS = 150_000


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules. A pair's key is `left * size + right`."""

    size: int
    sorted_keys: np.ndarray
    rank_of_key: np.ndarray
    merged_of_rank: np.ndarray

    @classmethod
    def of(cls, merges: np.ndarray, size: int) -> MergeTable:
        """Build the table from rows of (left, right, merged) token IDs ordered by rank."""
        left, right, merged = merges.T
        last_merge_rank = np.full(size, -1)
        np.maximum.at(last_merge_rank, merged, np.arange(len(merges)))
        # An out-of-order merge could create a pair that outranks the others in its own round.
        if (
            np.maximum(last_merge_rank[left], last_merge_rank[right])
            >= np.arange(len(merges))
        ).any():
            raise ValueError("a merge uses a token that a later merge makes")
        # Append a sentinel key larger than all others to keep search results in bounds.
        keys = np.append(left * size + right, size * size)
        order = np.argsort(keys, kind="stable")
        return cls(size, keys[order], order.astype(np.int32), merged.astype(np.int32))

    @property
    def no_rank(self) -> int:
        return len(self.merged_of_rank)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        idx = np.searchsorted(self.sorted_keys, keys)
        return np.where(
            self.sorted_keys[idx] == keys, self.rank_of_key[idx], self.no_rank
        )

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Apply all merges to each word. Words must be non-empty."""
        symbols = words.values.copy()
        lengths = words.lengths
        word_ids = np.arange(len(words))
        # ranks[i] is the rank of the pair at (i, i + 1); the last symbol of a word has no rank.
        ranks = self.ranks(symbols, np.roll(symbols, -1))
        ranks[words.offsets[1:] - 1] = self.no_rank
        finished = [words.head(0)]
        finished_word_ids = [word_ids[:0]]

        while len(word_ids):
            starts = np.cumsum(lengths) - lengths
            symbol_to_word = np.repeat(np.arange(len(word_ids)), lengths)
            min_ranks = np.full(len(word_ids), self.no_rank, np.int32)
            np.minimum.at(min_ranks, symbol_to_word, ranks)
            is_active = min_ranks < self.no_rank
            target_ranks = min_ranks[symbol_to_word]
            keep_mask = target_ranks < self.no_rank
            finished.append(
                RaggedArray.of_lengths(symbols[~keep_mask], lengths[~is_active])
            )
            finished_word_ids.append(word_ids[~is_active])

            merge_idx = _drop_overlaps(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_idx] = self.merged_of_rank[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            word_idx = symbol_to_word[merge_idx]
            # Recompute ranks only for the pairs adjacent to a merge; the rest are unchanged.
            inner_idx = merge_idx[merge_idx > starts[word_idx]]
            prev_idx = inner_idx - 1 - ~keep_mask[inner_idx - 1]
            ranks[merge_idx] = self.no_rank
            ranks[prev_idx] = self.ranks(symbols[prev_idx], symbols[inner_idx])
            inner_idx = merge_idx[merge_idx + 2 < starts[word_idx] + lengths[word_idx]]
            ranks[inner_idx] = self.ranks(symbols[inner_idx], symbols[inner_idx + 2])

            lengths = (lengths - np.bincount(word_idx, minlength=len(word_ids)))[
                is_active
            ]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            word_ids = word_ids[is_active]
        return concat_ragged(finished).take(
            np.argsort(np.concatenate(finished_word_ids), kind="stable")
        )


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer backed by a few megabytes of arrays, serialized with each job."""

    splitter: WordSplitter
    merges: MergeTable
    special_ids: dict[str, int]
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    adjoin: np.ndarray
    token_bytes: RaggedArray

    @classmethod
    def load(cls, path: str) -> Tokenizer:
        """Load a `tokenizer.json`. Relative paths are resolved against `$TOKENIZER_DIR`, if set.

        The file is only needed on the driver.
        """
        settings = json.loads(
            Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        )
        model = settings["model"]
        unsupported = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError("only plain byte-level BPE is supported")

        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        alphabet = _byte_level_alphabet()
        special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        size = max([*vocab.values(), *special_ids.values()]) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)

        bytes_by_id = [b""] * size
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        for token, token_id in vocab.items():
            if suffix and token.endswith(suffix):
                token = token.removesuffix(suffix) + alphabet[ord(" ")]
            bytes_by_id[token_id] = token.translate(byte_decoder).encode("latin-1")
        for token, token_id in special_ids.items():
            bytes_by_id[token_id] = token.encode()
        token_bytes = RaggedArray.of_bytes(pa.array(bytes_by_id))

        return cls(
            WordSplitter.for_settings(settings),
            MergeTable.of(merges, size),
            special_ids,
            byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
            final_byte_ids=np.array(
                [vocab[char + suffix] for char in alphabet], np.int32
            ),
            adjoin=_build_byte_adjacency(token_bytes),
            token_bytes=token_bytes,
        )

    @property
    def size(self) -> int:
        return self.merges.size

    def encode(self, text: Column | str) -> Column:
        """Encode text as token IDs, without truncating or adding special tokens.

        Null and empty strings produce an empty array. Invalid UTF-8 is encoded as U+FFFD.
        """

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(self)
            return (encoder.encode(texts).to_lists() for texts in batches)

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token IDs to text, including special tokens.

        A null array produces an empty string, and null or unknown IDs are skipped. Invalid UTF-8
        becomes U+FFFD, and the end-of-word suffix becomes a space.
        """

        @arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return self.texts_of(RaggedArray.of_lists(id_lists, null=-1))

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single UDF call, returning a struct of `ids` and `decoded`."""

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in map(Encoder(self).encode, batches):
                fields = [ids.to_lists(), self.texts_of(ids)]
                yield pa.StructArray.from_arrays(fields, ["ids", "decoded"])

        return round_trip(text)

    def ids_of_words(self, words: RaggedArray) -> RaggedArray:
        """Return the token IDs of words given as UTF-8 bytes."""
        data = words.values
        last_idx = words.offsets[1:] - 1
        symbols = self.byte_ids[data]
        symbols[last_idx] = self.final_byte_ids[data[last_idx]]
        # Split words between bytes that are never adjacent in a token, since no merge can span
        # them. This limits the number of merge rounds, even for languages written without spaces.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjoin[data[:-1], data[1:]]
        is_boundary[words.offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        merged = self.merges.merge(RaggedArray(symbols, segment_offsets))
        return merged.joined(np.searchsorted(segment_offsets, words.offsets))

    def texts_of(self, ids: RaggedArray) -> pa.Array:
        in_vocab = (ids.values >= 0) & (ids.values < self.size)
        ids, texts = ids if in_vocab.all() else ids.where(in_vocab), []
        for batch_slice in iter_batch_slices(ids.lengths, BATCH_TOKENS):
            offsets = ids.offsets[batch_slice.start : batch_slice.stop + 1]
            tokens = ids.values[offsets[0] : offsets[-1]]
            if len(tokens) <= BATCH_TOKENS:
                data = self.token_bytes.take(tokens).joined(offsets - offsets[0])
                texts += data.to_binary().to_pylist()
            else:
                chunks = np.array_split(tokens, len(tokens) // BATCH_TOKENS)
                texts.append(
                    b"".join(self.token_bytes.take(chunk).values for chunk in chunks)
                )
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class Encoder:
    """Per-task batch encoder that caches each word's token IDs to avoid repeating merges."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        special_ids = tokenizer.special_ids
        self._words = pa.array(
            [token.encode("utf-32-le") for token in special_ids], pa.large_binary()
        )
        self._ids = RaggedArray(
            np.array([*special_ids.values()], np.int32), np.arange(len(special_ids) + 1)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = map_text_chunks(texts, BATCH_BYTES, self._encode)
        # Arrow would otherwise retain the memory allocated for its hash tables.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode(self, texts: pa.Array) -> RaggedArray:
        words, text_offsets = self._tokenizer.splitter.split(texts)
        num_cached = len(self._words)
        # Put cached words first so they keep their dictionary indices and new words are appended.
        dict_array = pa.concat_arrays(
            [self._words, words.to_binary()]
        ).dictionary_encode()
        new_words = to_utf8(
            RaggedArray.of_bytes(dict_array.dictionary[num_cached:], np.uint32)
        )
        ids = concat_ragged([self._ids, self._tokenizer.ids_of_words(new_words)])
        if num_cached < REMEMBERED_WORDS:
            self._words = dict_array.dictionary[:REMEMBERED_WORDS]
            self._ids = ids.head(len(self._words))
        return ids.take(dict_array.indices[num_cached:].to_numpy()).joined(text_offsets)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str = BYTE_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 hashes of its token IDs and decoded text."""
    round_trip_col = Tokenizer.load(tokenizer_file).round_trip("text").alias("coded")
    ids_csv = array_join(col("coded.ids").cast("array<string>"), ",")
    return (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip_col)
        .select(
            "doc_id",
            F.size("coded.ids").cast("long").alias("n_tokens"),
            sha2(ids_csv, 256).alias("ids_sha256"),
            sha2("coded.decoded", 256).alias("decoded_sha256"),
        )
    )


def _drop_overlaps(at: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, starting with the first."""
    is_consecutive = np.diff(at, prepend=-2) == 1
    if not is_consecutive.any():
        return at
    run_starts = np.maximum.accumulate(np.where(is_consecutive, 0, at))
    return at[(at - run_starts) % 2 == 0]


def _byte_level_alphabet() -> str:
    """Return each byte's vocabulary character: itself if visible, otherwise one from U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    )


def _build_byte_adjacency(tokens: RaggedArray) -> np.ndarray:
    same_token = np.diff(tokens.row_of_values()) == 0
    adjacency = np.zeros((256, 256), bool)
    adjacency[tokens.values[:-1][same_token], tokens.values[1:][same_token]] = True
    return adjacency
