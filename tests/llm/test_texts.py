"""Secrets, token ids, token counts and languages of texts. The credentials are made up for the test."""

from __future__ import annotations

import random
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from crowdflow.llm.bpe import encode_texts
from crowdflow.llm.language import ByteTagger, identify_languages, train_tagger
from crowdflow.llm.queries import tokenizer_path
from crowdflow.llm.secret_scan import find_secrets, random_spans, redact_secrets
from crowdflow.llm.token_counts import count_tokens, frequent_pre_tokens
from tests.llm.rows import ODD, documents

MIXED = [*ODD, "It's <|endoftext|> here, they'LL say ###*** 2024!", "Σίσυφος ΟΔΟΣ", "a\x1cb\x85c\xa0d\u2003e", "𖿴 x!!!", "e\u0301 İ"]


def test_known_formats_and_random_strings(spark):
    random_key = "f7Kq9ZtB2mXw8RcV4nLs6YpD1hGj"
    texts = ["Password: 'hunter22' x", "token=abc", "AKIA" + "Q" * 16, "id " + "0a" * 12, f"see {random_key} now",
             "123e4567-e89b-12d3-a456-426614174000", "supercalifragilisticexpialidocious", None, "password: token: abcdefg"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {0: [("assign", 0, 19)], 1: [], 2: [("access", 0, 20)], 3: [("hex", 3, 27)],
                     4: [("entropy", 4, 4 + len(random_key))], 5: [], 6: [], 7: [], 8: []}
    clean = {r.doc_id: (r.text, r.n_chars) for r in redact_secrets(documents(spark, texts)).collect()}
    assert clean[0] == ("[SECRET]' x", 11) and clean[1] == ("token=abc", 9) and clean[7] == (None, None)


def test_secrets_joined_to_known_formats_are_found(spark):
    # Made-up keys: an access key and its secret, and a random string before a long hexadecimal number.
    access, secret, number = "AKIA" + "Q7ZX" * 4, "f7Kq9ZtB2mXw8RcV4nLs6YpD1hGj5TbE3uWa0QxN", "0a1b2c3d" * 4
    texts = [f"keys {access}/{secret} end", f"id {secret}-{number} end"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in find_secrets(documents(spark, texts)).collect()}
    assert found == {0: [("access", 5, 25), ("entropy", 25, 66)], 1: [("entropy", 3, 44), ("hex", 44, 76)]}
    clean = {r.doc_id: r.text for r in redact_secrets(documents(spark, texts)).collect()}
    assert clean == {0: "keys [SECRET][SECRET] end", 1: "id [SECRET][SECRET] end"}


def test_entropy_windows_equal_a_plain_computation():
    rng = random.Random(2)
    for _ in range(50):
        text = "".join(rng.choices("abcdefghijklmnop0123456789"[:rng.randint(2, 26)], k=rng.randint(24, 90)))
        covered = set()
        for i in range(len(text) - 23):
            counts = np.array([text[i:i + 24].count(c) for c in set(text[i:i + 24])]) / 24
            if -(counts * np.log2(counts)).sum() >= 3.4 - 1e-12:
                covered |= set(range(i, i + 24))
        assert {p for a, b in random_spans(text, 0, 3.4) for p in range(a, b)} == covered


def test_token_ids_and_counts_equal_the_library(spark):
    rng = random.Random(4)
    texts = MIXED + ["".join(rng.choices("ab é!#'s 9ñ", k=rng.randint(0, 60))) for _ in range(200)]
    docs, library = documents(spark, texts), Tokenizer.from_file(tokenizer_path().removeprefix("file://"))
    right = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    for r in encode_texts(docs, tokenizer_path(), decode=True).collect():
        assert array("I", bytes(r.ids)).tolist() == right[r.doc_id], repr(texts[r.doc_id])[:60]
        assert r.decoded == library.decode(right[r.doc_id], skip_special_tokens=False)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, tokenizer_path(), frequent=5).collect()}
    assert counts == {i: (len((t or "").encode()), len(right[i])) for i, t in enumerate(texts)}
    assert count_tokens(docs.where("false"), tokenizer_path()).count() == 0
    with pytest.raises(ValueError):
        count_tokens(docs, tokenizer_path("byte_bpe_50k.json"))


def test_languages_of_unseen_texts(spark):
    rng = random.Random(6)
    parts = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "öst"]}
    texts = [(lang, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))) for lang in parts for _ in range(60)]
    rng.shuffle(texts)
    known = documents(spark, [t for _, t in texts[:90]] + [None, ""], [lang for lang, _ in texts[:90]] + ["aa", None])
    tagger = train_tagger(known)
    rows = identify_languages(documents(spark, [t for _, t in texts[90:]] + [None, "", "12 34"]), tagger).collect()
    names = [r.lang_pred for r in sorted(rows)]
    assert names == [lang for lang, _ in texts[90:]] + ["und"] * 3
    assert all(0 <= r.score <= 1 for r in rows)
    nothing = identify_languages(documents(spark, ODD), train_tagger(known.where("false")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_gradients_equal_differences():
    model = ByteTagger(["a", "b", "c"])
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    data, target = np.random.default_rng(1).integers(0, 256, (9, 5)), np.array([0, 1, 2, 1, 0])

    def loss() -> float:
        return -np.log(model.label(data)[:, target, np.arange(5)]).mean()

    for name, grad in model.gradients(data, target).items():
        weight, at = model.weights[name], np.unravel_index(np.abs(grad).argmax(), grad.shape)
        old = weight[at]
        weight[at] = old + 0.01
        up = loss()
        weight[at] = old - 0.01
        slope = (up - loss()) / 0.02
        weight[at] = old
        assert abs(slope - grad[at]) < 1e-4


def test_frequent_pre_tokens_come_from_all_documents(spark):
    docs = spark.range(40_000).selectExpr("id AS doc_id", "concat('w', id % 15000) AS text")
    assert len(set(frequent_pre_tokens(docs, 20_000))) == 15_000
