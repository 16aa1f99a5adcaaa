import random
from collections import Counter
from itertools import combinations

import pytest

from gaugeflow import scratch
from gaugeflow.llm.chosen_path import ChosenPathSearch
from gaugeflow.llm.components import connected_components
from gaugeflow.llm.jaccard_join import find_near_duplicates
from tests.llm.support import (
    brute_force_components,
    documents,
    edge_case_rows,
    random_text,
    random_words,
)


def shingle_set(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def make_near_duplicate(seed: int, variant: int, edits: int) -> str:
    words = random_words(150, seed)
    rng = random.Random(variant)
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{variant}"
    return " ".join(words)


def test_degrees_and_components_match_brute_force(spark):
    cluster = [
        make_near_duplicate(1, variant, edits=variant % 3 + 1) for variant in range(90)
    ]
    chain = [
        " ".join(random_words(400, 2)[start : start + 104])
        for start in range(0, 200, 10)
    ]
    at_threshold = [
        random_text(count, seed) for seed in range(10, 60) for count in (104, 84)
    ]
    below_threshold = [
        random_text(count, seed) for seed in range(60, 70) for count in (104, 83)
    ]
    shared_suffix = [
        f"{random_text(60, seed)} {random_text(60, 3)}" for seed in range(100, 160)
    ]
    duplicates = [cluster[0]] * 5 + [
        chain[3].upper(),
        "two words",
        "Two  words\n",
        "two other words",
    ]
    texts = [
        *cluster,
        *chain,
        *at_threshold,
        *below_threshold,
        *shared_suffix,
        *duplicates,
    ]
    random.Random(0).shuffle(texts)
    rows = sorted(
        [*enumerate(texts, 1), *edge_case_rows(1000)], key=lambda row: row[0] or 0
    )

    shingles = [shingle_set(text) for _, text in rows]
    edges = [
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if (overlap := len(shingles[i] & shingles[j]))
        and 9 * overlap >= 4 * (len(shingles[i]) + len(shingles[j]))
    ]
    expected = [
        (doc_id, rows[root][0], degree, doc_id == rows[root][0])
        for (doc_id, _), (degree, root) in zip(
            rows, brute_force_components(len(rows), edges)
        )
    ]
    small_bucket_search = ChosenPathSearch(task_sets=32, brute_force_sets=4)
    result = find_near_duplicates(
        documents(spark, rows), search=small_bucket_search, block_texts=16
    )
    assert Counter(map(tuple, result.drop("identity").collect())) == Counter(expected)


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_run_count_increases_with_recall_and_depth():
    assert (
        ChosenPathSearch(recall=0.9).runs(4)
        < ChosenPathSearch().runs(4)
        < ChosenPathSearch().runs(12)
    )
    with pytest.raises(ValueError):
        ChosenPathSearch(recall=1)


def test_connected_components_with_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    nodes = random.Random(0).sample(range(90), 90)
    path_edges = zip(nodes[:24], nodes[1:25], strict=True)
    star_edges = ((nodes[25], leaf) for leaf in nodes[26:80])
    edges = [*path_edges, *star_edges]
    edges_df = spark.createDataFrame(edges, "node long, parent long")
    with scratch.workspace() as stage:
        actual = dict(connected_components(edges_df, stage).collect())
    expected = brute_force_components(90, edges)
    assert actual == {
        node: root for node, (_, root) in enumerate(expected) if node != root
    }


def test_connected_components_merges_edges_split_across_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    edges_df = spark.createDataFrame([(3, 1), (3, 2)], "node long, parent long")
    with scratch.workspace() as stage:
        assert dict(connected_components(edges_df, stage).collect()) == {2: 1, 3: 1}
