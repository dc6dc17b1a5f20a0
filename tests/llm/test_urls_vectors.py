"""URL verdicts and vector groups against plain computations."""

from __future__ import annotations

import numpy as np

from crowdflow.llm import vectors
from crowdflow.llm.queries import URL_RULES
from crowdflow.llm.urls import filter_urls, judge_unseen_hosts

LABELLED = "url string, bad boolean"


def test_fixed_rules_by_host_and_path(spark):
    cases = {"https://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
             "http://a.example.com/en/?q=x://y": ("a.example.com", "/en/", "example.com/en/", "block"),
             "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
             "x://b.net/fr/1#t": ("b.net", "/fr/1", "net/fr/", "block"), "http://b.net": ("b.net", "", None, "allow"),
             "b.net/fr/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(i, u, "html", 1) for i, u in enumerate(cases)], "page_id long, url string, html string, id int")
    rows = filter_urls(pages, spark.createDataFrame([], LABELLED), URL_RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == dict(enumerate(cases.values()))


def test_learned_combinations(spark):
    def urls(n: int, start: int = 0) -> list[tuple[str, bool]]:
        hosts = [("win", "org", "play", True), ("win", "org", "news", False), ("shop", "org", "play", False)]
        return [(f"http://{h}.{t}/{f}/{i}?ref=1", bad) for i in range(start, start + n) for h, t, f, bad in hosts]

    labelled = spark.createDataFrame([*urls(30), (None, True), ("http://x.org", None)], LABELLED)
    unseen = urls(5, 100)
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(unseen)], "page_id long, url string")
    found = {r.page_id: r.verdict for r in filter_urls(pages, labelled, {}).collect()}
    assert found == {i: "block" if bad else "allow" for i, (_, bad) in enumerate(unseen)}


def test_shared_names_and_the_size_of_the_table_change_no_rule(spark):
    # Made-up addresses: 12 bad pages share 25 query names, which are over 33 million combinations.
    names = "&".join(f"n{i}=1" for i in range(25))
    bad = [(f"http://h{i}.org/a/{i}?{names}", True) for i in range(12)]
    pages = spark.createDataFrame([(0, "http://new.org/b/?n7=1"), (1, "http://new.org/b/?m=1")], "page_id long, url string")
    for others in (10, 15_000):
        labelled = spark.createDataFrame(bad + [(f"http://h{i}.org/a/{i}?m=1", False) for i in range(others)], LABELLED)
        found = {r.page_id: r.verdict for r in filter_urls(pages, labelled, {}).collect()}
        assert found == {0: "block", 1: "allow"}


def test_hosts_are_judged_without_their_own_labels(spark):
    rows = [(f"http://H{h}.org:80/{f}/{i}", f == "win") for h in range(12) for i in range(3) for f in ("win", "news")]
    rows += [(f"http://odd.org/news/{i}", True) for i in range(40)] + [("no.scheme/win/", True), (None, True), ("http:///win/", True)]
    found = {r.host: tuple(r)[1:] for r in judge_unseen_hosts(spark.createDataFrame(rows, LABELLED)).collect()}
    assert found["odd.org"] == (40, 40, 0, 0)
    assert len(found) == 13 and all(found[f"h{h}.org"][:2] == (6, 3) and found[f"h{h}.org"][3] == 3 for h in range(12))


def test_links_equal_brute_force_with_blocks_and_clusters(spark):
    rng = np.random.default_rng(8)
    centre = rng.standard_normal(16)
    rows = [centre + rng.standard_normal(16) * 0.15 for _ in range(250)] + list(rng.standard_normal((250, 16)))
    rows += [rows[0], rows[0] * 3]
    labels = [1 if i % 3 else 2 for i in range(len(rows))]
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == labels) & ~np.eye(len(rows), dtype=bool)
    table = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(rows, labels))]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0], []]
    table += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0].tolist(), None)]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    result = vectors.near_duplicate_vectors(df, shard=60).cache()
    found = {r.vec_id: r for r in result.collect()}
    assert len(found) == len(table)
    assert sum(found[i].n_links for i in range(len(rows))) >= 0.98 * linked.sum()
    assert all(found[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in found if i >= 1000)
    roots = vectors.smallest_linked(*np.nonzero(linked), len(rows))
    assert [found[i].component_id for i in range(len(rows))] == roots.tolist()
    assert vectors.audit_links(df, result) >= 0.98
    assert vectors.near_duplicate_vectors(df.where("false")).count() == 0


def test_a_chain_through_many_clusters_is_one_group(spark):
    # Each vector is near the next few only, so the chain passes from cluster to cluster; the others are far from all.
    rng = np.random.default_rng(10)
    turns = rng.standard_normal((12, 24))
    chain = [turns[i // 30] * (1 - i % 30 / 30) + turns[i // 30 + 1] * (i % 30 / 30) for i in range(330)]
    rows = np.array([*chain, *rng.standard_normal((200, 24))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    order = rng.permutation(len(rows))
    df = spark.createDataFrame([(int(i), v.tolist(), 1, 5) for i, v in zip(order, rows)],
                               "vec_id long, embedding array<double>, label int, id int").selectExpr("*", "1 as cell", "2 as links")
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df, shard=40).collect()}
    roots = order[:330].min()
    assert {found[i].component_id for i in order[:330]} == {roots}
    assert all(found[i].component_id == i and found[i].n_links == 0 for i in order[330:])
    assert all(found[i].n_links <= n for i, n in zip(order, linked.sum(1)))
    assert sum(r.n_links for r in found.values()) >= 0.99 * linked.sum()


def test_small_groups_count_in_the_audit_and_the_search_widens_until_they_are_found(spark, monkeypatch):
    rng = np.random.default_rng(9)
    centre = rng.standard_normal(32)
    rows = [centre + rng.standard_normal(32) * 0.05 for _ in range(80)]
    rows += [v + rng.standard_normal(32) * 0.05 for v in rng.standard_normal((20, 32)) for _ in range(2)]
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    lossy = df.selectExpr("vec_id", "if(vec_id < 80, 79, 0) as n_links", "vec_id as component_id").cache()
    assert abs(vectors.audit_links(df, lossy) - 80 / 120) < 1e-9

    # Three linked pairs among 3,000 vectors are found although the first samples miss them, and no link gives no figure.
    far = rng.standard_normal((3000, 32))
    rare = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate([*far, *far[:3] * 2])], "vec_id long, embedding array<double>, label int")
    lost = rare.selectExpr("vec_id", "0 as n_links")
    assert vectors.audit_links(rare, lost) == 0 and vectors.audit_links(rare.where("vec_id < 3000"), lost) is None

    search = vectors.near_duplicate_vectors
    monkeypatch.setattr(vectors, "near_duplicate_vectors", lambda v, least, overlap: lossy if overlap else search(v, least, None, 30))
    found = {r.vec_id: (r.n_links, r.audited_recall) for r in vectors.audited_near_duplicates(df).collect()}
    assert found == {i: (79 if i < 80 else 1, 1.0) for i in range(120)}


def test_components_of_roots_named_by_several_tasks(spark):
    # 2 and 3 are roots without a smaller one of their own; 7 and 9 link them to each other and to 1.
    found = spark.createDataFrame([(7, 3), (7, 2), (8, 3), (9, 1), (9, 2), (5, 4), (6, 5), (6, 5)], "id long, root long")
    parts = {r.id: r.component for r in vectors.components_of_roots(found).collect()}
    assert {i: parts.get(i, i) for i in range(1, 10)} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4, 7: 1, 8: 1, 9: 1}
    assert vectors.components_of_roots(found).groupBy("id").count().where("count > 1").isEmpty()
