import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reachcast.llm.words import Words, iter_chunk_slices
from tests.llm.samples import lowered, shingle_set, tokenize

TEXTS = st.lists(
    st.text("aAb é\n\t\x00 ,—\U0001f600", max_size=40), min_size=1, max_size=6
)


def split_by_bounds(values, bounds):
    return [list(values[start:end]) for start, end in pairwise(bounds)]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_split_matches_regex_tokenizer_and_hashes_consistently(texts):
    words = Words.split(pa.array(["before", *texts])[1:])
    tokens = words.strings().to_pylist()
    assert split_by_bounds(tokens, words.bounds) == [tokenize(text) for text in texts]
    assert (
        len(set(zip(tokens, words.hashes())))
        == len(set(tokens))
        == len(set(words.hashes()))
    )


@settings(deadline=None, database=None)
@given(TEXTS)
def test_terms_are_lowercased_and_stripped_of_punctuation(texts):
    terms = Words.terms(pa.array(texts))
    expected = [re.findall("[abé\U0001f600]+", text.lower()) for text in texts]
    assert split_by_bounds(terms.strings().to_pylist(), terms.bounds) == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAb  ", max_size=30), min_size=1, max_size=5), st.integers(1, 5)
)
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, shingle_size):
    hashed = [
        set(hashes)
        for hashes in split_by_bounds(
            *Words.lowered(pa.array(texts)).shingle_sets(shingle_size)
        )
    ]
    exact = [shingle_set(tokenize(lowered(text)), shingle_size) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_long_words_are_hashed_without_truncation():
    variants = ["x" * i + "y" + "x" * (99 - i) for i in range(100)]
    variants += ["x" * i for i in range(1, 99)]
    assert len(np.unique(Words.split(pa.array(variants)).hashes())) == len(variants)


def test_chunks_cover_every_text_once():
    texts = pa.array(["", "x" * 5000, "", *["y" * 100] * 50])
    chunks = [texts[chunk_slice] for chunk_slice in iter_chunk_slices(texts, 1000)]
    assert pa.concat_arrays(chunks) == texts and 5 < len(chunks) < 15
