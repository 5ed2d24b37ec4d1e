import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kinledger.llm.words import Words
from kinledger.llm.workers import slice_by_bytes
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from([*"aAé \t\n\x0b\x00\xa0.", "b" * 7, "c" * 61])).map(
        "".join
    )
)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 6, None, "b" * 30, "", "c" * 3, "d" * 3])
    assert [texts[part].to_pylist() for part in slice_by_bytes(texts, 10)] == [
        ["a" * 6, None, "b" * 30],
        ["", "ccc", "ddd"],
    ]
    assert slice_by_bytes(texts[:0]) == []
