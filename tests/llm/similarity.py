"""Synthetic near-duplicate texts and a brute-force reference that groups them by pairwise Jaccard similarity."""

from itertools import combinations

from tests.llm.corpus import random_words, with_replacements, words_of


def shingles(text):
    words = words_of(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1) if words else 0)
    }


def brute_force_groups(texts, threshold_pct=80):
    shingle_sets = list(map(shingles, texts))
    components, degrees = list(range(len(shingle_sets))), [0] * len(shingle_sets)
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            low, high = sorted((components[a], components[b]))
            if low != high:
                components = [
                    low if component == high else component for component in components
                ]
    return list(
        zip(
            range(len(shingle_sets)),
            map(len, shingle_sets),
            components,
            degrees,
            strict=True,
        )
    )


def make_similar_texts(rng, crowd):
    """Generate `crowd` near-duplicates, sliding-window excerpts, small clusters and short texts sharing a prefix."""
    template = random_words(rng, 90)
    long_doc = random_words(rng, 400)
    shared_prefix = random_words(rng, 30)
    texts = [with_replacements(rng, template, rng.randrange(4)) for _ in range(crowd)]
    texts += [
        long_doc[start : start + rng.randrange(45, 60)] for start in range(0, 340, 2)
    ]
    for size in (1, 3, 5, 8, 9, 14, 24, 54, 104, 304):
        words = random_words(rng, size)
        texts += [
            words,
            words,
            words[: size - (size - 4) // 5],
            words[1 + max(size - 4, 0) // 5 :],
        ]
    texts += [shared_prefix + random_words(rng, rng.randrange(9)) for _ in range(20)]
    rng.shuffle(texts)
    return list(map(" ".join, texts))
