import json
import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from kerbwatt.llm.bpe import Codec, decode_ids, default_tokenizer, encode_texts
from kerbwatt.llm.merges import Merges
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows

TEXT_FRAGMENTS = (
    *"aA  \t\n\r'sStdΣςİß1²٣.!<|>_\x00\x1c\x85\xa0́  　﻿漢각😀\U000e0041é",
    *(
        "'re",
        "'LL",
        " the",
        "ing",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
    ),
)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, file):
    path = str(Path(os.environ["TOKENIZER_DIR"], file))
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(0, 40_000),
        generate_text(1, 3000).replace(" ", ""),
        "a" * 20_001,
        "!" * 47,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    tokenizer = Tokenizer.from_file(path)
    encodings = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encodings
    ]

    encoded_df = encode_texts(documents(spark, rows), path, with_decoded=True)

    assert_same_rows(encoded_df, expected)
    assert_same_rows(
        decode_ids(encoded_df, f"file://{path}"), [row[::2] for row in expected]
    )


def test_forces_boundaries_only_between_unmergeable_bytes():
    merges = Merges(json.loads(Path(default_tokenizer()).read_text("utf-8"))["model"])
    inner_pairs, final_pairs = merges.joinable
    assert inner_pairs[ord("t"), ord("h")] and final_pairs[ord("n"), ord("g")]
    assert not inner_pairs[ord("q"), ord("j")] and inner_pairs.mean() < 0.1


def test_handles_empty_input_and_invalid_token_ids(spark):
    assert encode_texts(documents(spark, []), default_tokenizer()).isEmpty()
    encoded_df = encode_texts(
        documents(spark, [(1, None)]), default_tokenizer(), with_decoded=True
    )
    assert encoded_df.first() == (1, [], "")
    ids_df = spark.sql(
        "VALUES (1, NULL), (2, array(0, NULL, -4, 999999, 1)) AS t (doc_id, ids)"
    )
    assert_same_rows(decode_ids(ids_df, default_tokenizer()), [(1, ""), (2, '! "')])


def test_rejects_unsupported_tokenizer_config():
    config = json.loads(Path(default_tokenizer()).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="byte-level BPE"):
        Codec(json.dumps(config))
