import random
from collections import Counter, defaultdict

import pytest

from kinledger.llm import divergence
from kinledger.llm.divergence import CellSize, audit_sources
from tests.llm.corpus import frame, with_clashing_columns, words_of

DOCUMENT_SCHEMA = "lang string, source string, text string"


def brute_force_divergence(rows, min_documents=10):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = words_of(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_shares(counts, vocabulary):
        total = sum(counts[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 2) // total for term in vocabulary}

    def term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    expected = []
    for (lang, source), counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        peers = {
            peer: peer_counts
            for (peer_lang, peer), peer_counts in term_counts.items()
            if peer_lang == lang
        }
        p, q = compute_shares(counts, vocabulary), compute_shares(
            sum(peers.values(), Counter()), vocabulary
        )
        peer_shares = {
            peer: compute_shares(peer_counts, vocabulary)
            for peer, peer_counts in peers.items()
            if peer != source
        }
        pairs = {
            peer: sum(term_divergence(p[term], shares[term]) for term in vocabulary)
            for peer, shares in peer_shares.items()
        }
        terms = {
            term: term_divergence(p[term], q[term])
            for term in vocabulary
            if counts[term] and p[term] > q[term]
        }
        for part, scores, limit in (("pair", pairs, None), ("term", terms, 10)):
            ranked = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            expected += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return sorted(expected)


def make_corpus(rng):
    """Build a skewed corpus where one source has about a third of the rows and each samples a different slice of 300 terms."""
    terms = ["".join(rng.choices("abCé😀ｚ", k=rng.randint(1, 4))) for _ in range(300)]
    rows = []
    for _ in range(900):
        source = rng.choice([0, rng.randrange(14), rng.randrange(14)])
        words = rng.choices(terms[source * 9 : source * 9 + 170], k=rng.randrange(25))
        rows.append(
            (
                rng.choice(["en", "en", "de", None]),
                f"site {source}",
                rng.choice(" ,7\n_").join(words),
            )
        )
    return rows


@pytest.mark.parametrize(
    ("session", "cell"), [("spark", CellSize()), ("cluster_spark", CellSize(3, 20))]
)
def test_audit_matches_brute_force(request, session, cell):
    rows = make_corpus(random.Random(cell.terms))
    audit = audit_sources(
        frame(request.getfixturevalue(session), rows, DOCUMENT_SCHEMA), cell=cell
    )
    assert sorted(audit.collect()) == brute_force_divergence(rows)


def test_pair_divergence_is_aggregated_from_bounded_cells(spark, monkeypatch):
    partial_divergences = divergence._partial_divergences

    def count_cell(cell):
        assert len(cell) < 14 and max(map(len, cell["places"].to_pylist())) <= 40
        partial_sums = partial_divergences(cell)
        return partial_sums.set_column(
            3, "value", [partial_sums["value"].to_numpy() * 0 + 1]
        )

    monkeypatch.setattr(divergence, "_partial_divergences", count_cell)
    audit = audit_sources(
        frame(spark, make_corpus(random.Random(1)), DOCUMENT_SCHEMA),
        cell=CellSize(3, 20),
    )
    (cell_count,) = {
        row.value for row in audit.filter("part = 'pair' AND lang = 'en'").collect()
    }
    assert cell_count >= 6


@pytest.mark.parametrize("count", [2**63 // 10**9 - 2, 2**63 // 10**9 - 1, 10**13 + 7])
def test_shares_are_exact_for_large_counts(spark, count):
    total, vocab_size = 3 * 10**14 + 1, 10**8
    df = frame(
        spark, [(count, total, vocab_size)], "count long, total long, terms long"
    )
    assert df.select(divergence._compute_share("count", "total")).first()[
        0
    ] == 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)


def test_edge_case_rows_and_ties(spark):
    rows = [
        (None, None, None),
        ("", "", "Tie tie"),
        (None, "ｚ", "b a"),
        (None, "😀", "b a"),
        ("", "mute", "1 2 3"),
    ] * 2
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", ""),
        ("alone", "a", "x y"),
        ("alone", "a", "x"),
    ]
    rows += [("", "long", "tie " * 1_500_000 + "a " + "z" * 300_000)]
    documents = with_clashing_columns(
        frame(spark, rows, DOCUMENT_SCHEMA), "term", "count", "value"
    )
    actual = sorted(audit_sources(documents, min_documents=2).collect())
    assert (
        actual == brute_force_divergence(rows, 2)
        and ("rare", "a", "pair", "b", 0, 1) in actual
    )


def test_inputs_without_rows_or_terms(spark):
    assert audit_sources(frame(spark, [], DOCUMENT_SCHEMA)).collect() == []
    no_term_rows = [("en", "a", None), ("en", "b", "42")]
    assert sorted(
        audit_sources(frame(spark, no_term_rows, DOCUMENT_SCHEMA)).collect()
    ) == brute_force_divergence(no_term_rows)
