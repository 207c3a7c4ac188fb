"""Top-k collocation mining per language, using best-first branch-and-bound search.

For a phrase that occurs ``a`` times in ``n`` words, a split into two parts that occur ``l`` and
``r`` times scores floor(1000 a n / (l r)). The phrase's score is the minimum over its splits. A
suffix occurs at least as often as the full phrase, so a prefix that occurs ``l`` times gives an
upper bound of 1000 n / l for every phrase that starts with it. The first word is the most frequent
prefix and gives the tightest bound.

The *frontier* is initialised with the frequent words. Each iteration takes a batch of entries with
the highest bounds (a *wave*), counts their extensions in the corpus, and adds the frequent ones to
the frontier. Candidates with missing suffix counts are also added, bounded by their lowest known
split score. Once a language has k results, entries whose bound is below the k-th score are pruned;
possible ties are retained. As a result, only rare words are extended in a large corpus. The wave
size grows geometrically, which keeps the number of iterations low for any corpus.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    element_at,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_replace,
    sequence,
    size,
    struct,
    when,
)

from loanstream.llm.language import UNDETERMINED
from loanstream.llm.phrase_counts import (
    FILTER_CELLS,
    PhraseFilter,
    frequent_extensions,
    phrase_counts,
    phrase_keys,
    word_counts,
)
from loanstream.llm.skew import top_n_per_group
from loanstream.llm.workers import sanitise_text
from loanstream.runtime.local_rows import empty_table
from loanstream.runtime.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

SCORE_SCALE = 1000
RESULT_SCHEMA = (
    "lang string, rank long, phrase string, a long, l long, r long, n long, score long"
)


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the ``top`` phrases of 2 to ``max_words`` words.

    Phrases must occur at least ``min_count`` times. The other fields only affect performance: the
    per-language wave size starts from ``top`` and is multiplied by ``widening`` each iteration, and
    a phrase filter has at most ``filter_cells`` eight-byte cells.
    """

    top: int = 2000
    min_count: int = 100
    max_words: int = 5
    widening: int = 8
    filter_cells: int = FILTER_CELLS

    def __post_init__(self) -> None:
        if (
            min(self.top, self.min_count) < 1
            or self.widening < 2
            or not 2 <= self.max_words < 31
        ):
            raise ValueError(
                "counts must be positive, widening above 1, and max_words 2 to 30"
            )


def mine_collocations(
    docs: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top-scoring phrases for each ``lang``, with schema `RESULT_SCHEMA`.

    A phrase that only occurs within a single longer candidate is excluded. If splits tie, ``l`` and
    ``r`` come from the first. Tied phrases are ranked by ``a`` descending, then in byte order.

    A null language is treated as `UNDETERMINED`, and null or empty texts contribute no words. Texts
    are not truncated or deduplicated. Other columns are ignored, and empty input returns no rows.
    ``docs`` is scanned once or twice per iteration, so it should be materialized.
    """
    lang = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    texts = docs.select(lang.alias("lang"), sanitise_text().alias("text"))
    vocabulary = materialize(word_counts(texts))
    totals = broadcast_if_small(
        vocabulary.groupBy("lang").agg(F.sum("count").alias("n"))
    )
    word_count = totals.agg(F.sum("n")).first()[0]
    known_counts = vocabulary.filter(col("count") >= search.min_count)

    frontier, frontier_size = materialize_with_count(
        _initial_frontier(known_counts.join(totals, "lang"))
    )
    top_phrases = empty_table(docs.sparkSession, RESULT_SCHEMA)
    width = search.top
    while frontier_size:
        width *= search.widening
        wave, deferred = (
            _split_frontier(frontier, width)
            if width < frontier_size
            else (frontier, None)
        )
        new_counts = materialize(_count_around(texts, wave, word_count, search))
        known_counts = known_counts.union(new_counts.drop("enclosed"))
        prefixes, candidates = _split_extensions(
            wave.filter("size(missing) = 0"), new_counts, search.max_words
        )
        scored, scored_count = materialize_with_count(
            _min_score_splits(
                candidates.union(wave.filter("size(missing) > 0")), known_counts
            )
        )
        top_phrases = _merge_top_k(
            top_phrases, scored.filter("size(missing) = 0"), scored_count, search.top
        )
        entries = prefixes.union(
            scored.filter("size(missing) > 0").select(*frontier.columns)
        )
        entries = entries if deferred is None else entries.union(deferred)
        frontier, frontier_size = materialize_with_count(
            _prune_frontier(entries, top_phrases, search.top)
        )
    return top_phrases


def association_score(a: Column, n: Column, left: Column, right: Column) -> Column:
    """Compute floor(`SCORE_SCALE` * a * n / (left * right)), exact for counts up to 16 digits."""
    a, n, left, right = (count.cast("decimal(16,0)") for count in (a, n, left, right))
    return call_function(
        "div", a * n * lit(SCORE_SCALE).cast("decimal(4,0)"), left * right
    )


def _initial_frontier(words: DataFrame) -> DataFrame:
    """Build the initial frontier from single words.

    ``counts`` holds the count of each prefix, ending with the full phrase. Entries with ``missing``
    suffixes are candidates that still need those counts; all others are prefixes to extend.
    """
    one = lit(1)
    bound = association_score(one, col("n"), col("count"), one).alias("bound")
    missing = array().cast("array<string>").alias("missing")
    return words.select(
        "lang", "phrase", array("count").alias("counts"), "n", bound, missing
    )


def _split_frontier(frontier: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """Return the top ``width`` entries per language by bound, including ties, and the remainder."""
    bound_counts = frontier.groupBy("lang", "bound").count()
    running_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("bound"))
    )
    top_bounds = bound_counts.withColumn("ahead", running_count - col("count")).filter(
        col("ahead") < width
    )
    cutoffs = broadcast_if_small(
        top_bounds.groupBy("lang").agg(F.min("bound").alias("floor"))
    )
    with_cutoff = frontier.join(cutoffs, "lang")
    in_wave = col("bound") >= col("floor")
    return with_cutoff.filter(in_wave).drop("floor"), with_cutoff.filter(~in_wave).drop(
        "floor"
    )


def _count_around(
    texts: DataFrame, wave: DataFrame, word_count: int, search: SearchConfig
) -> DataFrame:
    """Return `phrase_counts` for the wave's frequent extensions and missing suffixes.

    A single pass is used when the prefixes are too rare to average two frequent extensions each,
    as in the early waves of a large corpus. Otherwise, extensions are first counted by key to avoid
    building strings for the many rare ones.
    """
    prefixes = wave.filter("size(missing) = 0")
    prefix_filter = PhraseFilter()
    prefix_count, occurrences = prefixes.agg(
        F.count("*"), F.sum(element_at("counts", -1))
    ).first()
    if prefix_count:
        prefix_filter = PhraseFilter.of(phrase_keys(prefixes), search.filter_cells)
    keys = phrase_keys(wave.select("lang", explode("missing").alias("phrase")))
    if prefix_count and occurrences >= 2 * search.min_count * prefix_count:
        expected_matches = occurrences + word_count * prefix_filter.mistakes_per_word()
        keys = keys.union(
            frequent_extensions(
                texts, prefix_filter, expected_matches, search.min_count
            )
        )
        prefix_filter = PhraseFilter()
    counts = phrase_counts(
        texts, word_count, PhraseFilter.of(keys, search.filter_cells), prefix_filter
    )
    return counts.filter(col("count") >= search.min_count)


def _split_extensions(
    prefixes: DataFrame, new_counts: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the prefixes' one-word extensions as (prefixes to extend, candidates to score)."""
    children = new_counts.withColumn(
        "parent", regexp_replace("phrase", r" [^ ]+\z", "")
    )
    joined = children.join(
        prefixes.withColumnRenamed("phrase", "parent"), ["lang", "parent"]
    )
    extensions = joined.withColumn("counts", array_append("counts", col("count")))
    at_max_length = size("counts") == max_words
    return (
        extensions.filter(~at_max_length).select(*prefixes.columns),
        extensions.filter(at_max_length | ~col("enclosed")).select(*prefixes.columns),
    )


def _min_score_splits(candidates: DataFrame, known_counts: DataFrame) -> DataFrame:
    """Return each candidate's lowest-scoring known split as ``bound``, ``l`` and ``r``.

    Suffixes that have not been counted yet are listed in ``missing``.
    """
    k = col("k")
    left = element_at("counts", col("k"))
    right = col("r")
    score = association_score(element_at("counts", -1), col("n"), left, right)
    split = when(
        right.isNotNull(), struct(score.alias("bound"), k, left.alias("l"), right)
    )
    missing = collect_set(when(right.isNull(), col("rest")))
    return (
        candidates.withColumn("k", explode(sequence(lit(1), size("counts") - 1)))
        .withColumn("rest", expr("substring_index(phrase, ' ', k - size(counts))"))
        .join(known_counts.toDF("lang", "rest", "r"), ["lang", "rest"], "left")
        .groupBy("lang", "phrase", "counts", "n")
        .agg(F.min(split).alias("cut"), missing.alias("missing"))
        .select("lang", "phrase", "counts", "n", "cut.*", "missing")
    )


def _merge_top_k(
    top_phrases: DataFrame, settled: DataFrame, count: int, top: int
) -> DataFrame:
    """Merge up to ``count`` candidates, whose bounds are now exact scores, into the top-k results."""
    scored = settled.withColumns({"a": element_at("counts", -1), "score": col("bound")})
    candidates = top_phrases.drop("rank").union(
        scored.select(*top_phrases.drop("rank").columns)
    )
    order = [desc("score"), desc("a"), "phrase"]
    ranked = top_n_per_group(candidates, "lang", order, top, top + count)
    return materialize(
        ranked.withColumn("rank", col("rank").cast("long")).select(*top_phrases.columns)
    )


def _prune_frontier(frontier: DataFrame, top_phrases: DataFrame, top: int) -> DataFrame:
    """Drop entries whose bound is below their language's score at rank ``top``, if there is one."""
    cutoffs = top_phrases.filter(col("rank") == top).select(
        "lang", col("score").alias("cutoff")
    )
    with_cutoff = frontier.join(broadcast_if_small(cutoffs), "lang", "left")
    return with_cutoff.filter("cutoff IS NULL OR bound >= cutoff").drop("cutoff")
