"""Encode texts to token ids and back, with a byte-level BPE vocabulary in ``tokenizers`` JSON.

The file's own normalizer and word pattern are applied by the ``tokenizers`` package, so that its
Unicode tables decide. The words are then cut at their forced boundaries and merged by
``merges.Merges``. Each distinct word of a chunk is prepared once, and each fragment merged once.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
)
from tokenizers import Tokenizer

from kerbwatt.llm.arrays import (
    CHUNK_BYTES,
    TextBuffer,
    binary_array,
    iter_chunks,
    is_space,
    list_array,
    lengths_to_offsets,
    segment_sums,
    slice_by_size,
)
from kerbwatt.llm.merges import Merges, byte_alphabet
from kerbwatt.llm.tables import select_id_and_text, read_documents
from kerbwatt.sources import filesystem

DEFAULT_TOKENIZER = "word_bpe_49k.json"
# Larger chunks deduplicate better because a smaller share of their words is distinct.
_WORD_DEDUP_CHUNK_BYTES = 16 << 20
_ENCODE_SLICE_BYTES = 1 << 18


def encode_texts(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, and optionally the ``decoded`` text.

    The ids match ``tokenizers`` output without added special tokens, truncation or padding; special
    tokens that appear literally in a text map to their ids. A null text is treated as empty. Each
    input row produces one output row, regardless of text length and of null or duplicate ids.
    Other columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    codec = _load(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_id_and_text(docs).mapInArrow(
        partial(_encode_batches, codec, with_decoded), schema
    )


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``decoded``, keeping special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces, as in ``tokenizers``. Null and
    unknown ids are skipped, and a null array decodes to an empty string.
    """
    codec = _load(encoded.sparkSession, tokenizer_path)
    ids = coalesce(array_compact("ids"), array()).cast("array<long>").alias("ids")
    id_lists = encoded.select(col("doc_id").cast("long"), ids)
    return id_lists.mapInArrow(
        partial(_decode_batches, codec), "doc_id long, decoded string"
    )


def default_tokenizer() -> str:
    """Return the path to ``DEFAULT_TOKENIZER`` under ``$TOKENIZER_DIR``."""
    return f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 of both results."""
    docs = read_documents(spark, data_dir)
    return encode_texts(
        docs, tokenizer_path or default_tokenizer(), with_decoded=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


class Codec:
    """BPE encoder and decoder used by Spark tasks. Its size is proportional to the vocabulary."""

    def __init__(self, description: str) -> None:
        config = json.loads(description)
        _validate_tokenizer_config(config)
        tokenizer = Tokenizer.from_str(description)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.merges = Merges(config["model"])
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self.restores_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        if self.restores_bytes:
            byte_level_tokens = {
                i: token
                for i, token in id_to_token.items()
                if char_to_byte.keys() >= set(token)
            }
            id_to_token |= {
                i: bytes(map(char_to_byte.get, token))
                for i, token in byte_level_tokens.items()
            }
        self.tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )

    def encode(self, texts: list[str]) -> pa.Array:
        """Encode each text as a list of token ids."""
        words = []
        word_offsets = [0]
        special_positions = []
        special_ids = []
        for text in texts:
            for segment in self.specials.split(text):
                if segment in self.special_ids:
                    # Use a placeholder for the special token: one character encodes to one token.
                    special_positions.append(len(words))
                    special_ids.append(self.special_ids[segment])
                    words.append("!")
                else:
                    normalized = (
                        self.normalizer.normalize_str(segment)
                        if self.normalizer
                        else segment
                    )
                    words += [
                        word
                        for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
                    ]
            word_offsets.append(len(words))
        ids, token_offsets = self.merges.encode(words)
        ids = ids.copy()
        ids[token_offsets[special_positions]] = special_ids
        return list_array(ids, token_offsets[word_offsets])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().to_numpy()
        tokens = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            offsets = lengths_to_offsets(segment_sums(is_known, offsets))
        tokens = list_array(tokens.drop_null(), offsets)
        if not self.restores_bytes:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def _load(spark: SparkSession, path: str) -> Codec:
    """Load a tokenizer from a local file, or through Spark if the path has a URI scheme."""
    if "://" in path:
        return Codec(
            spark.read.text(filesystem.escape_glob(path), wholetext=True).first()[0]
        )
    with open(path, encoding="utf-8") as file:
        return Codec(file.read())


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    added_tokens = config["added_tokens"]
    if (
        model.get("type", "BPE") != "BPE"
        or last_step.get("type") != "ByteLevel"
        or last_step["add_prefix_space"]
        or (config["decoder"] or last_step)["type"] != "ByteLevel"
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in added_tokens
            for option in unsupported_token_options
        )
        or any(token["normalized"] and config["normalizer"] for token in added_tokens)
        or any(re.search(r"\s", token["content"]) for token in added_tokens)
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")


def _word_boundaries(texts: TextBuffer) -> np.ndarray:
    """Return the byte offsets of text boundaries and of whitespace that follows non-whitespace.

    A word may start with a space but cannot contain one elsewhere. The preceding character must be
    ASCII, or have a UTF-8 lead byte that no Unicode whitespace character uses.
    """
    data = texts.data
    space_positions = np.flatnonzero(is_space(data))
    prev1, prev2, prev3 = (
        data[np.maximum(space_positions - lag, 0)] for lag in (1, 2, 3)
    )
    follows_non_space = (
        ((prev1 > 0x20) & (prev1 < 0x80)) | (prev2 > 0xC2) | (prev3 > 0xE3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions[follows_non_space]] = is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary)


def _dictionary_encode_words(column: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of a text column and each text's word offsets."""
    texts = TextBuffer(column)
    boundaries = _word_boundaries(texts)
    words = binary_array(texts.data, boundaries).view(pa.string())
    return words.dictionary_encode(), np.searchsorted(boundaries, texts.offsets)


def _encode_chunk(codec: Codec, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, word_offsets = _dictionary_encode_words(chunk["text"])
    word_slices = slice_by_size(
        pc.binary_length(words.dictionary).to_numpy(), _ENCODE_SLICE_BYTES
    )
    encoded = [
        codec.encode(words.dictionary[word_slice].to_pylist())
        for word_slice in word_slices
    ]
    encoded = pa.chunked_array(encoded, pa.list_(pa.int32())).combine_chunks()
    for row_slice in slice_by_size(
        pc.binary_length(chunk["text"]).to_numpy(), _ENCODE_SLICE_BYTES
    ):
        offsets = word_offsets[row_slice.start : row_slice.stop + 1]
        ids_by_word = encoded.take(words.indices[offsets[0] : offsets[-1]])
        ids = list_array(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[offsets - offsets[0]]
        )
        yield pa.record_batch({"doc_id": chunk["doc_id"][row_slice], "ids": ids})


def _encode_batches(
    codec: Codec, with_decoded: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, _WORD_DEDUP_CHUNK_BYTES):
        for batch in _encode_chunk(codec, chunk):
            yield (
                batch.append_column("decoded", codec.decode(batch["ids"]))
                if with_decoded
                else batch
            )


def _decode_batches(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
        ):
            decoded = codec.decode(batch["ids"][row_slice])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
            )
