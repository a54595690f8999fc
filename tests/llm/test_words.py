import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.arrays import merge_ranges, pack, unpack
from millrace.llm.words import WHITESPACE_AND_PUNCTUATION, shingle_bags, split_words
from tests.llm.corpus import count_shingles

TEXTS = st.lists(st.text("aAb \n\t.é\x00😀\xa0", max_size=40), max_size=6)
hypothesis_settings = settings(database=None, deadline=None)


@hypothesis_settings
@given(TEXTS)
def test_word_spans_match_reference_regex(texts):
    words = split_words([text.encode() for text in texts], WHITESPACE_AND_PUNCTUATION)
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    expected_spans = [
        [match.span() for match in pattern.finditer(text)] for text in texts
    ]
    spans = zip(words.code_points(words.starts), words.code_points(words.ends))
    assert list(spans) == sum(expected_spans, [])
    assert np.diff(words.offsets).tolist() == [
        len(text_spans) for text_spans in expected_spans
    ]


@hypothesis_settings
@given(st.lists(st.text("aA\x00é", min_size=1, max_size=30), max_size=20))
def test_hashes_match_iff_words_match_ignoring_case(words):
    hashes = split_words([" ".join(words).encode()]).hashes.tolist()
    lowercased = [word.lower() for word in words]
    assert [hashes.index(word_hash) for word_hash in hashes] == [
        lowercased.index(word) for word in lowercased
    ]


@hypothesis_settings
@given(TEXTS)
def test_shingles_are_counted_per_text(texts):
    text_indices, _, counts = shingle_bags([text.encode() for text in texts], 2)
    for index, text in enumerate(texts):
        assert sorted(counts[text_indices == index]) == sorted(
            count_shingles(text, 2).values()
        )


@hypothesis_settings
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merged_ranges_cover_same_positions_without_overlap(spans):
    starts, lengths = np.array(spans, int).reshape(-1, 2).T
    merged = zip(*merge_ranges(starts, starts + lengths))
    covered = {
        position for start, length in spans for position in range(start, start + length)
    }
    assert [position for span in merged for position in range(*span)] == sorted(covered)
