"""Tests for source mixing against a reference budget allocation and schedule invariants."""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from loanstream.llm import mixing, queries
from loanstream.llm.mixing import MixConfig, cyclic_weights, named_weights, plan_mix
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    make_edge_case_rows,
    prose,
    make_corpus_df,
    add_conflicting_columns,
    split_words,
)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(names)}
    budget, targets = 1.5 * sum(sizes.values()), {}
    while weights:
        words_per_weight = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name
            for name in weights
            if words_per_weight * weights[name] > 2 * sizes[name]
        ]
        for name in capped_sources or list(weights):
            targets[name] = min(words_per_weight * weights.pop(name), 2 * sizes[name])
    return targets


def assert_meets_targets(usage_df, rows):
    """Assert that usage meets the reference targets for ``rows`` of (doc_id, text, source)."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    actual = collect_sorted_tuples(
        usage_df, "doc_id", "size", "source_size", "target", "taken"
    )
    assert Counter((*row[:3], round(row[3], 6)) for row in actual) == Counter(
        (doc_id, len(split_words(text)), sizes[source], round(targets[source], 6))
        for doc_id, text, source in rows
    )
    sampled_words = Counter()
    for _, size, source_size, target, words in actual:
        assert 0 <= words <= 2 * size
        sampled_words[source_size, round(target, 6)] += words
    source_counts = Counter(
        (sizes[source], round(target, 6)) for source, target in targets.items()
    )
    assert all(
        abs(sampled_words[key] / n_sources - key[1]) <= 0.5
        for key, n_sources in source_counts.items()
    )


def test_stored_sources_meet_targets(spark, data_dir):
    rows = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text", "source"
    )
    assert_meets_targets(queries.source_mix(spark, data_dir), rows)


def test_edge_case_rows_meet_targets(spark):
    rows = [*make_edge_case_rows(), (20, None, "en", "É"), (21, prose(1), "en", "Z")]
    mix = plan_mix(
        add_conflicting_columns(make_corpus_df(spark, rows)),
        cyclic_weights(3, 1, 2),
        MixConfig(1.5),
    )
    assert_meets_targets(
        mix.usage(), [(doc_id, text, source) for doc_id, text, _, source in rows]
    )


def test_schedule_preserves_source_ratios_in_every_window(spark, capsys):
    rows = [(n, prose(n, 10 + n % 50), "en", "abc"[n % 3]) for n in range(300)]
    weights = named_weights({"a": 3, "b": 1})
    config = MixConfig(total_share=0.6, block_words=16)
    mix = plan_mix(make_corpus_df(spark, rows), weights, config)
    columns = (
        "slot",
        "position",
        "words",
        "source_no",
        "doc_id",
        "epoch",
        "first_word",
    )
    schedule = collect_sorted_tuples(mix.schedule, *columns)
    reversed_input_mix = plan_mix(make_corpus_df(spark, rows[::-1]), weights, config)
    assert collect_sorted_tuples(reversed_input_mix.schedule, *columns) == schedule

    words_by_slot = Counter()
    source_by_slot = {}
    read_offsets = defaultdict(int)
    for slot, position, words, source, doc_id, epoch, first_word in schedule:
        assert (position, first_word) == (
            words_by_slot[slot],
            read_offsets[doc_id, epoch],
        )
        assert source_by_slot.setdefault(slot, source) == source
        words_by_slot[slot] += words
        read_offsets[doc_id, epoch] += words
    assert sum(size != 16 for size in words_by_slot.values()) <= 2
    source_order = list(source_by_slot.values())
    assert set(source_order) == {0, 1}
    assert all(
        abs(source_order[n : n + 40].count(1) - 10) <= 3
        for n in range(len(source_order) - 40)
    )
    mix.usage().explain()
    assert "Python" not in capsys.readouterr().out


def test_stored_source_slots_match_reference_schedule(spark, data_dir):
    usage_df = queries.source_mix(spark, data_dir).join(
        queries.read_corpus_table(spark, data_dir), "doc_id"
    )
    source_by_slot, block_counts = {}, {}
    for source, target, slots in collect_sorted_tuples(
        usage_df, "source", "target", "slots"
    ):
        block_counts[source] = math.ceil(round(target) / queries.MIX_CONFIG.block_words)
        assert all(source_by_slot.setdefault(slot, source) == source for slot in slots)
    sources = list(block_counts)
    end_offsets = list(accumulate(block_counts.values()))
    bits = end_offsets[-1].bit_length()
    block_by_slot = {slot: int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)}
    assert source_by_slot == {
        slot: sources[bisect_right(end_offsets, block_index)]
        for slot, block_index in block_by_slot.items()
        if block_index < end_offsets[-1]
    }


def test_mixed_documents_preserve_source_ratios_in_every_window(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(mixing, "_STRETCH_WORDS", 5000)
    rows = [(n, prose(n, 20), "en", "abc"[n // 300]) for n in range(900)]
    config = MixConfig(total_share=1.0, block_words=40)
    mixed_rows = mixing.mix_documents(
        make_corpus_df(spark, rows), cyclic_weights(3, 1, 2), config
    ).collect()
    assert len(mixed_rows) == 900
    for start in range(len(mixed_rows) - 60):
        window_counts = Counter(row.source for row in mixed_rows[start : start + 60])
        assert dict(window_counts) == pytest.approx({"a": 30, "b": 10, "c": 20}, abs=6)
    first_epoch = [row.doc_id for row in mixed_rows if row.source == "a"][:300]
    assert sorted(first_epoch) == list(range(300)) != first_epoch


def test_upsamples_and_downsamples_whole_documents(spark):
    rows = [(n, prose(n, 10), "en", "big" if n < 30 else None) for n in range(40)]
    docs_df = add_conflicting_columns(make_corpus_df(spark, [*rows, rows[-1]]))
    mixed_df = mixing.mix_documents(
        docs_df, cyclic_weights(1), MixConfig(total_share=1.0)
    )
    assert mixed_df.columns == docs_df.columns
    counts = Counter(source for (source,) in collect_sorted_tuples(mixed_df, "source"))
    assert dict(counts) == pytest.approx({"big": 20.5, None: 20.5}, abs=1)


def test_empty_input_produces_empty_mix(spark):
    assert plan_mix(make_corpus_df(spark, []), cyclic_weights(1)).usage().isEmpty()
