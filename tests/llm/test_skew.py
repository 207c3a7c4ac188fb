"""Lookup joins and top-N ranking on skewed keys."""

from pyspark.sql.functions import broadcast, col, spark_partition_id

from loanstream.llm import skew
from loanstream.runtime.settings import session_settings
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import make_corpus_df


def test_skewed_join_spreads_hot_and_null_keys_across_partitions(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(skew, "HOT_KEYS", 1)
    monkeypatch.setattr(skew, "broadcast_if_small", broadcast)
    keys = [0] * 400 + [None] * 300 + list(range(1, 101))
    skewed_df = make_corpus_df(spark, list(enumerate(keys)), "id long, key long")
    key_counts = {key: keys.count(key) for key in range(0, 101, 2)}
    lookup_df = make_corpus_df(spark, key_counts.items(), "key long, uses long")
    joined_df = skew.join_skewed_lookup(skewed_df, lookup_df, "key", "uses", col("id"))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = collect_sorted_tuples(joined_df, "id", "uses", spark_partition_id())
    assert [row[:2] for row in actual] == [
        (n, key_counts.get(key)) for n, key in enumerate(keys)
    ]
    partition_ids = [partition_id for *_, partition_id in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 150


def test_top_n_per_group_returns_first_ranked_rows_of_skewed_groups(spark):
    rows = [("hot" if n % 50 else "cold", n * 7919 % 3001) for n in range(3000)]
    ranked_df = skew.top_n_per_group(
        make_corpus_df(spark, rows, "key string, n long"), "key", ["n"], 3, 3000
    )
    assert collect_sorted_tuples(ranked_df) == [
        (*row, rank)
        for key in ("cold", "hot")
        for rank, row in enumerate(sorted(row for row in rows if row[0] == key)[:3], 1)
    ]
