"""Check the array and word helpers against pure Python equivalents."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tabreg.llm import words
from tabreg.llm.arrays import HashTable
from tabreg.llm.words import CachedWordEncoder, hash_words
from tabreg.llm.workspace import resolve_filesystem

KEY_STRATEGY = st.integers(0, 2**64 - 1) | st.integers(0, 40)
TEXTS_STRATEGY = st.lists(
    st.text("ab \n\x00é  ", max_size=40).map(str.encode), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(st.sets(KEY_STRATEGY), st.lists(KEY_STRATEGY))
def test_hash_table_lookups_match_dict(keys, probes):
    expected = {key: index for index, key in enumerate(keys)}
    table = HashTable(np.array(list(expected), np.uint64), np.arange(len(expected)), -1)
    lookup_keys = [*keys, *probes]
    assert table.get(np.array(lookup_keys, np.uint64)).tolist() == [
        expected.get(key, -1) for key in lookup_keys
    ]


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_consistent_and_collision_free(texts):
    actual = hash_words(texts)
    tokens = [word for text in texts for word in text.split()]
    assert np.diff(actual.offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(tokens))
        == len(set(actual.hashes))
        == len(set(zip(tokens, actual.hashes)))
    )


def test_full_cache_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(words, "MEMO_WORDS", 2)
    encoder = CachedWordEncoder(
        lambda uncached_words: [word.upper().encode() for word in uncached_words], "u1"
    )
    for texts in ([b"a b  c", b"", b" d a"], [b""], [b"c b a " + b"x" * 99]):
        codes, offsets = encoder.encode(texts)
        assert [
            codes[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        ] == [*map(bytes.upper, texts)]


def test_local_path_and_file_uris_resolve_to_same_path():
    assert {
        resolve_filesystem(path)[1]
        for path in ("/data/a b", "file:/data/a b", "file:///data/a b")
    } == {"/data/a b"}
