import re
from collections import Counter, defaultdict

import pytest

from gaugeflow.llm.mixing import mix_sources, resample
from tests.llm.support import documents, edge_case_rows, random_text

BLOCK = 64
SOURCES = ["big"] * 8 + ["Zed", "Zed", "é", "😀", "￿", None]
ROWS = [
    *(
        (doc_id, random_text(20 + doc_id, doc_id), SOURCES[doc_id % len(SOURCES)])
        for doc_id in range(280)
    ),
    (300, "tiny source of\x0bwords", "a"),
    (301, None, "wordless"),
    *((doc_id, text, "big") for doc_id, text in edge_case_rows(400)),
]


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def reference_mixing_targets() -> dict[str | None, float]:
    sizes = defaultdict(int)
    for _, text, source in ROWS:
        sizes[source] += size(text)
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {
        name: index % 3 + 1 for index, name in enumerate(source_names)
    }, {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * rate > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * rate for name, weight in uncapped.items()}
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(documents(spark, ROWS), block_words=BLOCK)


@pytest.fixture(scope="module")
def amounts(mix):
    return mix.documents.collect()


def test_each_source_meets_its_target_word_count(amounts):
    targets = reference_mixing_targets()
    sampled_words = defaultdict(int)
    assert Counter((row.doc_id, row.size) for row in amounts) == Counter(
        (doc_id, size(text)) for doc_id, text, _ in ROWS
    )
    for row in amounts:
        assert row.target == pytest.approx(targets[row.source])
        full_epochs = row.target // max(row.source_size, 1)
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5)


def test_source_proportions_hold_throughout_schedule(mix):
    slots = defaultdict(list)
    for piece in mix.schedule.orderBy("slot", "offset").collect():
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        slots[piece.slot].append(piece)
    slot_sources = [pieces[0].source for pieces in slots.values()]
    partial_block_sources = [
        pieces[0].source
        for pieces in slots.values()
        if sum(p.length for p in pieces) != BLOCK
    ]
    assert all(
        len({piece.source for piece in pieces}) == 1 for pieces in slots.values()
    )
    assert len(partial_block_sources) == len(set(partial_block_sources))

    block_counts = Counter(slot_sources)
    running_counts = Counter()
    for count, source in enumerate(slot_sources, 1):
        running_counts[source] += 1
        assert (
            abs(
                running_counts[source]
                - block_counts[source] * count / len(slot_sources)
            )
            < 5
        )


def test_resampling_repeats_whole_rows(spark, mix, amounts):
    docs_df = documents(spark, ROWS)
    expected = Counter()
    for row in amounts:
        expected[row.doc_id] += int(row.taken / max(row.size, 1) + 0.5)
    result = resample(docs_df, mix)
    assert result.columns == docs_df.columns
    rows = result.collect()
    assert Counter(row.doc_id for row in rows) == +expected
    assert {row[:3] for row in rows} <= set(ROWS)


def test_result_is_independent_of_input_order(spark, amounts):
    result = mix_sources(
        documents(spark, ROWS[::-1]), block_words=BLOCK
    ).documents.collect()
    assert Counter(result) == Counter(amounts)


def test_empty_input(spark):
    assert mix_sources(documents(spark, [])).documents.collect() == []


def test_resampling_plan_has_one_shuffle_and_no_broadcast(spark, mix):
    plan = (
        resample(documents(spark, ROWS), mix)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"\w*Exchange", plan) == ["Exchange"]
