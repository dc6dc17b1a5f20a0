"""Near words, forms and roots equal a comparison of all pairs. The misspelt words are made up for the test."""

from __future__ import annotations

import random

import pytest

from crowdflow.llm import spelling
from tests.llm.rows import ODD, documents


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


def plain_groups(counts: dict[str, int]) -> dict:
    forms, near = {}, {w: [v for v in counts if one_edit(w, v)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None

    def root(word: str) -> str:
        return root(forms[word]) if forms[word] else word

    return {w: (forms[w], root(w), counts[w], len(near[w]), counts.get(forms[w])) for w in counts}


@pytest.mark.parametrize("max_pairs", [20_000, 3])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, max_pairs):
    monkeypatch.setattr(spelling, "MAX_PAIRS", max_pairs)
    rng, counts = random.Random(5), {}
    for _ in range(40):
        word = "".join(rng.choices("abé", k=rng.randint(5, 9)))
        for n in (300, 90, 20, 4):
            counts[word] = n + rng.randint(0, 3)
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "bß", word[i] * 2]) + word[i + 1:]
    counts |= {"aaaaa": 9, "aaaaaa": 9, "aaaaaaa": 30, "x" * 3000: 5, "x" * 2999 + "y": 50}
    counts = {w: n for w, n in counts.items() if w}
    rows = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, rest string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(rows).collect()}
    assert found == plain_groups(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = [*ODD, "HELLO hello, Hello-ÄRGER ärger Ärger Ärger four", None]
    found = {r.word: r.n for r in spelling.count_words(documents(spark, texts)).collect()}
    assert found == {"hello": 3, "Ärger": 3}
    assert spelling.group_variants(spelling.count_words(documents(spark, ODD).where("false"))).count() == 0
