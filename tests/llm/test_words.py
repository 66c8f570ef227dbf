"""Tests for vectorised word tokenisation against ``bytes.split``."""

from hypothesis import given
from hypothesis import strategies as st

from tallymesh.llm.words import Words

FRAGMENTS = st.sampled_from(
    [b" ", b"\t", b"\r", b"\x0e", b"\0", b"a", b"b", b"8 bytes!", b"long" * 4]
)


@given(
    st.lists(st.lists(FRAGMENTS, max_size=30).map(b"".join) | st.binary(), max_size=8)
)
def test_words_match_bytes_split_and_hashes_do_not_collide(texts):
    words = Words.of(texts)
    expected = [word for text in texts for word in text.split()]
    assert list(words.counts) == [len(text.split()) for text in texts]
    assert [
        words.data[offset:][:size].tobytes()
        for offset, size in zip(words.begins, words.lengths)
    ] == expected
    assert list(words.hashes) == [Words.of([word]).hashes[0] for word in expected]
    assert len(set(words.hashes)) == len(set(expected))
