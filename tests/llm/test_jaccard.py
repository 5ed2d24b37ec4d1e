import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from kinledger.llm.jaccard import voronoi
from kinledger.llm.jaccard.join import drop_near_duplicates, find_near_duplicate_groups
from kinledger.llm.jaccard.sets import ShingleSets
from kinledger.llm.jaccard.voronoi import link_regions
from kinledger.sources.scratch import Scratch
from tests.llm.corpus import (
    frame,
    random_words,
    keeps_clashing_columns,
    with_clashing_columns,
    with_replacements,
)
from tests.llm.similarity import brute_force_groups, make_similar_texts, shingles


@pytest.mark.parametrize(
    ("session", "percent", "task_shingles"),
    [("spark", 50, 10**6), ("cluster_spark", 80, 9000)],
)
def test_groups_match_brute_force(request, session, percent, task_shingles):
    texts = make_similar_texts(random.Random(percent), crowd=100)
    documents = frame(request.getfixturevalue(session), list(enumerate(texts)))
    groups = find_near_duplicate_groups(
        documents, threshold=percent / 100, task_shingles=task_shingles
    )
    assert sorted(groups.collect()) == brute_force_groups(texts, percent)


def make_single_region_df(spark, sets):
    rows = [
        ("0", 0, doc_id, 1, *pair)
        for doc_id, pair in enumerate(zip(sets.sizes.tolist(), sets.pack().to_pylist()))
    ]
    return frame(
        spark,
        rows,
        "region string, marks long, doc_id long, copies long, n_shingles long, shingles binary",
    )


def test_pivots_find_each_link_in_mixed_region_exactly_once(spark):
    texts = [text for text in make_similar_texts(random.Random(2), crowd=600) if text]
    sets = ShingleSets.of_texts(pa.array(texts), 5)
    region_df = make_single_region_df(spark, sets)
    with Scratch(spark) as scratch:
        link_counts = dict(
            link_regions(region_df, Fraction(4, 5), 10**6, scratch)
            .groupBy("doc_id")
            .sum("links")
            .collect()
        )
    assert link_counts == {
        doc_id: links for doc_id, _, _, links in brute_force_groups(texts) if links
    }


def test_intersection_and_union_sizes_match_python_sets():
    texts = [text for text in make_similar_texts(random.Random(3), crowd=60) if text]
    sets = ShingleSets.of_texts(pa.array(texts), 5)
    python_sets = list(map(shingles, texts))
    assert (
        sets.overlaps()
        == np.triu([[len(a & b) for b in python_sets] for a in python_sets], 1)
    ).all()
    expected_sizes = [
        [(len(a & b), len(a | b)) for b in python_sets[:9]] for a in python_sets
    ]
    assert (
        np.dstack(sets.compared_with(sets.take(np.arange(9)))) == expected_sizes
    ).all()


def test_pivots_find_all_sample_links_without_tiling(spark, data_dir, monkeypatch):
    def fail_if_called(*_):
        raise AssertionError("this step was switched off")

    documents = spark.read.parquet(str(data_dir / "sf0.01" / "documents.parquet"))
    groups = sorted(find_near_duplicate_groups(documents).collect())
    monkeypatch.setattr(voronoi, "_tile_links", fail_if_called)
    assert sorted(find_near_duplicate_groups(documents).collect()) == groups
    monkeypatch.setattr(voronoi, "_pivots_among", fail_if_called)
    with pytest.raises(Exception, match="switched off"):
        find_near_duplicate_groups(documents)


def test_dense_region_of_short_texts_is_split_by_pair_count(spark):
    rng = random.Random(4)
    base_words = random_words(rng, 60)
    sets = ShingleSets.of_texts(
        pa.array(
            [" ".join(with_replacements(rng, base_words, 1)) for _ in range(1500)]
        ),
        5,
    )
    with Scratch(spark) as scratch:
        regions = voronoi._split_oversized_regions(
            make_single_region_df(spark, sets), Fraction(4, 5), 2_000_000, scratch
        )
        sizes = [
            size for df in regions for _, size in df.groupBy("region").count().collect()
        ]
    assert len(sizes) > 10 and max(sizes) < 600


def test_edge_case_rows(spark):
    long_text = " ".join(map(str, range(200_000)))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "A b"),
        (4, "A b"),
        (4, "A"),
        (-5, "a\tB"),
        (None, "a b"),
        (6, "É"),
    ]
    rows += [(7, "é"), (8, long_text), (9, f"{long_text} more")]
    groups = find_near_duplicate_groups(
        with_clashing_columns(frame(spark, rows), "n_shingles"), task_shingles=100_000
    )
    assert groups.orderBy("doc_id").collect() == [
        (None, 1, None, 0),
        (-5, 1, -5, 1),
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, -5, 1),
        (6, 1, 6, 0),
        (7, 1, 7, 0),
        (8, 199_996, 8, 1),
        (9, 199_997, 8, 1),
    ]


def test_keeps_one_document_per_group_with_all_columns(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "A B"), (3, None), (4, None), (None, "a b")]
    deduplicated = (
        drop_near_duplicates(with_clashing_columns(frame(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduplicated] == [
        None,
        1,
        3,
        4,
    ] and keeps_clashing_columns(deduplicated)


def test_empty_input(spark):
    assert find_near_duplicate_groups(frame(spark, [])).collect() == []
