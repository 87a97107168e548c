import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbwatt.llm.arrays import TextBuffer, iter_chunks
from tests.llm.corpus import make_texts, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\x0b\x00\x1c", max_size=40), max_size=6))
def test_words_and_hashes_match_regex_tokenization(strings):
    texts = TextBuffer(pa.array(["skipped", *strings])[1:])
    words = texts.words()
    expected = [word for text in strings for word in split_words(text)]

    assert words.counts.tolist() == [len(split_words(text)) for text in strings]
    assert texts.cut(words.starts, words.ends).cast(pa.string()).to_pylist() == expected
    hashes = texts.hashes(words.starts, words.ends).tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_thue_morse_words_avoid_polynomial_hash_collision():
    parities = [n.bit_count() % 2 for n in range(1 << 14)]
    texts = make_texts(
        *("".join(letters[bit] for bit in parities) for letters in ("ab", "ba"))
    )
    assert len(np.unique(texts.hashes(texts.offsets[:-1], texts.offsets[1:]))) == 2


def test_chunks_are_bounded_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * size for size in (4, 0, 4, 30, 1, 1, 9)]})
    assert [len(chunk) for chunk in iter_chunks([batch, batch[:0]], limit=8)] == [
        3,
        1,
        2,
        1,
    ]
