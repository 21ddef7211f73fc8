"""Byte-level BPE encoding and lossless decoding of Arrow batches, using ``tokenizers``.

The library represents bytes as printable characters. Decoding maps each token's characters back to
bytes and concatenates them before UTF-8 decoding, so characters that span several tokens are
preserved.

Each batch is split into words at spaces where the split pattern is guaranteed to start a new match.
Each distinct word is tokenized once, and Arrow gathers the ids. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from itertools import chain, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from topicloom.llm.batches import (
    byte_view,
    lengths_to_offsets,
    slice_bounds,
    slice_batches,
)
from topicloom.llm.rows import text_or_empty
from topicloom.plans.bounds import collect_bounded_arrow

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization for the default ranks: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code points; the rest map to code points from 256 up.
PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
# The UTF-8 lead bytes of all whitespace characters.
WHITESPACE_LEAD_BYTES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
MAX_RANKS = 1 << 20
TEXT_BYTES = 1 << 23
LIBRARY_BYTES = 1 << 16
OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "packed_ids": "binary",
    "starts": "array<int>",
    "ends": "array<int>",
    "decoded": "binary",
}


class Codec(NamedTuple):
    """A tokenizer and its lookup table from token id to bytes."""

    tokenizer: Tokenizer
    token_bytes: pa.Array

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> Codec:
        """Load a file with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_RANKS_FILE}"
        )
        lines = collect_bounded_arrow(spark.read.text(path), MAX_RANKS, "token ranks")[
            "value"
        ]
        entries = (line.split() for line in lines.to_pylist() if line.strip())
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Codec:
        """Build a codec in which token pairs merge at the rank of their concatenation, if any."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte needs a rank")
        code_points = count(256)
        to_char = {
            byte: byte if byte in PRINTABLE_BYTES else next(code_points)
            for byte in range(256)
        }
        vocab = {
            token.decode("latin-1").translate(to_char): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(vocab, key=vocab.get)
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        tokenizer = Tokenizer(models.BPE(vocab, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        to_byte = {char: byte for byte, char in to_char.items()}
        decoded = {
            rank: token.translate(to_byte).encode("latin-1")
            for token, rank in vocab.items()
        }
        return cls(
            tokenizer, pa.array([decoded.get(rank) for rank in range(max(decoded) + 1)])
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts to ids, treating strings like ``<|endoftext|>`` as plain text."""
        data, offsets = byte_view(texts)
        is_word_start = np.zeros(len(data) + 1, dtype=bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_word_start[spaces[~np.isin(data[spaces + 1], WHITESPACE_LEAD_BYTES)]] = True
        is_word_start[offsets] = True
        splits = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(splits) - 1, *map(pa.py_buffer, (splits, data))
        )
        words = words.dictionary_encode()
        ids_by_word = self._encode_each(words.dictionary).take(words.indices)
        bounds = ids_by_word.offsets.take(np.searchsorted(splits, offsets))
        return pa.ListArray.from_arrays(bounds, ids_by_word.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes, or to null if it is null or has a null or unknown id."""
        flat = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat, 0), pc.less(flat, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(in_range, flat, None))
        bounds = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(bounds, tokens, mask=ids.is_null()), b""
        )

    def offsets(self, ids: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
        """Return [start, end) character offsets. Tokens that split a character all include it."""
        data, token_offsets = byte_view(self.token_bytes.fill_null(b"?"))
        is_lead_byte = data & 0xC0 != 0x80
        lead_counts = np.diff(lengths_to_offsets(is_lead_byte)[token_offsets]).astype(
            np.int32
        )
        span_lengths = lead_counts + ~np.append(is_lead_byte, True)[token_offsets[:-1]]
        flat = ids.flatten().to_numpy()
        bounds = lengths_to_offsets(ids.value_lengths().to_numpy())
        char_offsets = lengths_to_offsets(lead_counts[flat]).astype(np.int32)
        ends = char_offsets[1:] - np.repeat(char_offsets[bounds[:-1]], np.diff(bounds))
        starts = ends - span_lengths[flat]
        return pa.ListArray.from_arrays(bounds, starts), pa.ListArray.from_arrays(
            bounds, ends
        )

    def _encode_each(self, words: pa.Array) -> pa.ListArray:
        """Encode words in small batches, since ``tokenizers`` encodings use a lot of memory."""
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for start, end in slice_bounds(words, LIBRARY_BYTES):
            batch = words[start:end].to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], chunks[0].type)
            )
        return pa.concat_arrays(chunks)


def encode(
    documents: DataFrame,
    codec: Codec,
    outputs: Sequence[str] = ("token_ids", "starts", "ends"),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Encode each document without truncation or special tokens.

    Null text is treated as empty and yields no tokens. Invalid UTF-8 is replaced with U+FFFD. Rows
    are encoded independently and keep their order, so null and duplicate ids pass through. Other
    columns are ignored.

    Args:
        outputs: The columns to return after the id and ``n_tokens``. ``packed_ids`` holds the
            ``token_ids`` as little-endian unsigned 32-bit integers, the training shard format.
            ``starts`` and ``ends`` are offsets in code points. ``decoded`` holds the decoded bytes,
            for round-trip validation in the same pass.
    """
    if unknown := set(outputs) - set(OUTPUT_TYPES):
        raise ValueError(f"Unknown outputs: {', '.join(sorted(unknown))}")
    broadcast_codec = documents.sparkSession.sparkContext.broadcast(tuple(codec))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        local_codec = Codec(*broadcast_codec.value)
        for batch in slice_batches(batches, max_bytes=TEXT_BYTES):
            ids = local_codec.encode(batch["text"])
            results = {"token_ids": ids, "packed_ids": _pack_ids(ids)}
            if "starts" in outputs or "ends" in outputs:
                results["starts"], results["ends"] = local_codec.offsets(ids)
            if "decoded" in outputs:
                results["decoded"] = local_codec.decode(ids)
            columns = {
                id_column: batch["id"],
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            yield pa.record_batch(columns | {name: results[name] for name in outputs})

    text = F.make_valid_utf8(text_or_empty(text_column))
    input_df = documents.select(
        F.col(id_column).cast("long").alias("id"), text.alias("text")
    )
    output_fields = (f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    schema = ", ".join(chain([f"`{id_column}` long", "n_tokens long"], output_fields))
    return input_df.mapInArrow(encode_partition, schema)


def decode(
    encoded: DataFrame,
    codec: Codec,
    id_column: str = "doc_id",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Decode token ids, returning each row's id, ``decoded`` bytes and UTF-8 ``text``.

    Incomplete characters in ``text`` are replaced with U+FFFD. Both outputs are null if the token
    list is null or contains a null or unknown id.
    """
    broadcast_codec = encoded.sparkSession.sparkContext.broadcast(tuple(codec))

    @F.arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return Codec(*broadcast_codec.value).decode(ids)

    decoded = encoded.select(id_column, to_bytes(ids_column).alias("decoded"))
    return decoded.withColumn(
        "text", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _pack_ids(ids: pa.ListArray) -> pa.Array:
    buffers = ids.offsets.to_numpy() * np.int32(4), ids.values.to_numpy().astype("<u4")
    return pa.Array.from_buffers(
        pa.binary(), len(ids), [None, *map(pa.py_buffer, buffers)]
    )
