import re

import numpy as np

from basketry.llm import near_vectors as module
from basketry.llm.near_vectors import near_vectors


def by_hand(rows, threshold=0.95):
    """Links and components from comparing all pairs."""
    units = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows if v and None not in v and 0 < np.linalg.norm(v) < np.inf}
    links = {i: [j for j in units if i in units and j != i and units[i] @ units[j] >= threshold] for i, _ in rows}
    label, changed = {i: i for i in links}, True
    while changed:
        changed = False
        for i, near in links.items():
            low = min([label[i], *(label[j] for j in near)])
            changed, label[i] = changed or low < label[i], low
    return sorted((i, len(links[i]), label[i], label[i] == i) for i in links)


def made_up_vectors(n, crowd, seed=1):
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, 16))
    rows[1:n // 5:2] = rows[:n // 5 - 1:2] + 0.05 * rng.standard_normal((n // 10, 16))
    rows[-crowd:] = rows[-1] + 0.05 * rng.standard_normal((crowd, 16))
    rows[n // 2:n // 2 + 20] = rows[n // 2]
    return [(int(i) * 3, r.tolist()) for i, r in zip(rng.permutation(n), rows)]


def test_links_equal_those_of_all_pairs(spark):
    nan, inf = float("nan"), float("inf")
    rows = made_up_vectors(1500, 700) + [(1, None), (2, []), (4, [0.0] * 16), (5, [1.0, nan] * 8), (7, [inf] * 16), (8, [None, 1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as node", "2 as unit")
    odd = {i for i, _ in rows[-6:]}
    wanted = by_hand([r for r in rows if r[0] not in odd]) + [(i, 0, i, True) for i in odd]
    assert sorted(map(tuple, near_vectors(vectors).collect())) == sorted(wanted)


def test_one_link_joins_two_crowds(spark):
    """Both ends of the only link between the crowds have more nearer neighbours than a list holds."""
    rng = np.random.default_rng(2)
    angles = np.radians([0] * 30 + [5, 23] + [28] * 30)
    rows = np.concatenate([np.cos(angles)[:, None], np.sin(angles)[:, None], 0.001 * rng.standard_normal((62, 14))], axis=1)
    rows = list(enumerate(rows.tolist()))
    wanted = by_hand(rows)
    assert {component for _, _, component, _ in wanted} == {0}
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors(vectors).collect())) == wanted


def test_parts_of_a_group_are_dealt_out_singly(spark, monkeypatch, capsys):
    """Members come parted by group, as from a join of large tables."""
    monkeypatch.setattr(module, "BLOCK_ROWS", 10)
    unit = np.array([1.0, 0.0]).tobytes()
    members = spark.createDataFrame([(i, 0, 1, unit) for i in range(200)], "node long, component long, copies long, unit binary")
    counted = module._links_in_groups(members.repartition("component"), 0.95)
    assert {r.links for r in counted.collect()} == {200}
    counted.explain()
    assert re.search(r"hashpartitioning\(component#\d+L, low#\d+, high#\d+", capsys.readouterr().out)


def test_rare_links_are_found_in_a_table_of_many_leaves(spark, monkeypatch):
    """Few leaf sets of two vectors part the pairs of a small table as often as those of a very large one."""
    for name, value in {"BLOCK_ROWS": 2, "FORESTS": 2, "AUDITED": 100}.items():
        monkeypatch.setattr(module, name, value)
    rng = np.random.default_rng(3)
    rows = rng.standard_normal((20_000, 64))
    rows[:30] = rows[30:60] + 0.32 * rng.standard_normal((30, 64))
    linked = {i for i, links, _, _ in by_hand(list(enumerate(rows[:60].tolist()))) if links}
    vectors = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    found = {r.vec_id for r in near_vectors(vectors).where("n_links > 0").collect()}
    assert len(linked) > 30 and found <= linked and len(found) >= 0.9 * len(linked)


def test_empty_table_and_null_identifier(spark):
    vectors = spark.createDataFrame([(None, [1.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, near_vectors(vectors).collect()), key=str) == [(3, 0, 3, True), (None, 0, None, True)]
    assert near_vectors(vectors.limit(0)).count() == 0
