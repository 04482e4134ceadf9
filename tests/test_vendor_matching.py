"""Test connected components against union-find, and name similarity against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations
from string import ascii_lowercase

import pytest

from procurelens.books import Books
from procurelens.operators.linkage import connected_components
from procurelens.operators.similarity import choose_lsh_params, find_similar_names
from tests.builders import OTHER_GSTIN, make_vendor
from tests.comparison import assert_same_rows


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    nodes = [f"N{number:04d}" for number in rng.sample(range(900), 900)]
    edges = [
        *zip(nodes[:199], nodes[1:200]),
        *((nodes[200], node) for node in nodes[201:500]),
    ]
    edges += [rng.sample(nodes[500:], 2) for _ in range(220)]

    parent = {}

    def find_root(node: str) -> str:
        return find_root(parent[node]) if node in parent else node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    edges_df = spark.createDataFrame(
        [sorted(edge, reverse=True) for edge in edges], "high string, low string"
    )
    assert_same_rows(
        connected_components(edges_df), [(node, find_root(node)) for node in parent]
    )


def test_connected_components_converges_on_long_chain(spark):
    chain_df = spark.range(5000).selectExpr(
        "format_string('%05d', id + 1) AS high", "format_string('%05d', id) AS low"
    )
    assert connected_components(chain_df).filter("low = '00000'").count() == 5000


def brute_force_similar_pairs(vendors_df) -> set[tuple]:
    entries = []
    for row in vendors_df.dropna(subset=["vendor_id", "vendor_name"]).collect():
        name = re.sub("[^A-Za-z0-9]+", " ", row.vendor_name).lower().strip()
        entries.append(
            (row.vendor_id, {name[i : i + 3] for i in range(len(name) - 2)}, row.gstin)
        )
    return {
        (
            id_a,
            id_b,
            len(a & b) / len(a | b),
            gstin_a is not None and gstin_a == gstin_b,
        )
        for (id_a, a, gstin_a), (id_b, b, gstin_b) in combinations(sorted(entries), 2)
        if a and 5 * len(a & b) >= 4 * len(a | b)
    }


def assert_finds_similar_pairs(vendors_df, **options) -> None:
    rows = find_similar_names(vendors_df, **options).collect()
    actual_pairs = set(map(tuple, rows))
    expected_pairs = brute_force_similar_pairs(vendors_df)
    assert len(rows) == len(actual_pairs) and actual_pairs <= expected_pairs
    assert len(actual_pairs) >= 0.99 * len(expected_pairs) > 0
    assert actual_pairs >= {pair for pair in expected_pairs if pair[2] == 1}


def test_finds_similar_names_in_sample_data(spark, sample_folder):
    assert_finds_similar_pairs(Books(spark, sample_folder("sf0.01")).vendors)


@pytest.mark.parametrize("crowded_above", [1, 32, 10_000])
def test_finds_similar_names_when_many_share_a_prefix(spark, exports, crowded_above):
    rng = random.Random(8)
    long_name = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(600))
    names = [
        f"Lantern Trading Company Branch {rng.randrange(3000)}" for _ in range(250)
    ]
    names += [
        "ABC",
        "abc!",
        " A.B.C",
        "ab",
        "AB",
        "名前",
        "名前",
        None,
        "Café Noir",
        "CAFÉ NOIR",
        "abcabc",
        "bcabca",
    ]
    names += [long_name, long_name + " and sons", long_name[:200]]
    rows = [
        make_vendor(f"V{n}", vendor_name=name, gstin=rng.choice([OTHER_GSTIN, None]))
        for n, name in enumerate(names)
    ]
    vendors_df = Books(
        spark, exports(vendors=[*rows, make_vendor(None, vendor_name="ABC")])
    ).vendors
    assert_finds_similar_pairs(vendors_df, crowded_above=crowded_above)


def test_find_similar_names_broadcasts_only_trigram_counts(
    spark, exports, plan_of, monkeypatch
):
    rows = [
        make_vendor(f"V{n}", vendor_name=f"Lantern Trading Company Branch {n}")
        for n in range(40)
    ]
    plans, dataframe_cls = [], type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    plans.append(
        plan_of(
            find_similar_names(
                Books(spark, exports(vendors=rows)).vendors, crowded_above=4
            )
        )
    )
    assert re.findall(r"Broadcast\w+Join \W*(\w+)", "".join(plans)) == ["trigram"]


def test_recall_is_high_at_similarity_threshold(spark, exports):
    rng, rows = random.Random(9), []
    for pair_id in range(3000):
        name = "".join(rng.sample(ascii_lowercase, 22))
        rows += [
            make_vendor(f"{pair_id} long", vendor_name=name),
            make_vendor(f"{pair_id} short", vendor_name=name[:18]),
        ]
    assert (
        find_similar_names(Books(spark, exports(vendors=rows)).vendors)
        .filter("similarity = 0.8")
        .count()
        >= 2985
    )


@pytest.mark.parametrize("names", [0, 10**3, 10**9])
def test_lsh_params_bound_false_negative_rate_at_any_input_size(names):
    num_bands, band_size = choose_lsh_params(names, threshold=0.8, miss_rate=0.001)
    assert (1 - 0.8**band_size) ** num_bands <= 0.001
