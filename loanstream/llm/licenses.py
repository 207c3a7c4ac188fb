"""Detect the licence of each file in a directory tree, using only DataFrame operations.

Texts and templates are represented as sparse TF-IDF vectors of unigrams and bigrams, and joined on
the term to compute cosine similarity. Licence files are matched on their full text and on the title
in their header, which distinguishes versions of a long licence. Other files are matched on each
*notice*: consecutive sentences, anywhere in the text, that mention licensing and use the template
vocabulary. A file with no licence of its own inherits from the licence file in its nearest ancestor
directory.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    inline,
    lead,
    lit,
    log,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from loanstream.llm.license_templates import NO_GRANT, TITLES, standard_templates
from loanstream.llm.skew import join_skewed_lookup
from loanstream.llm.workers import unique_column_name, sanitise_text
from loanstream.runtime.local_rows import create_local_table
from loanstream.runtime.scratch import broadcast_if_small, materialize

Templates = Sequence[tuple[str, str]]

LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_.][^/]*)?$"
    r"(?<!\.(c|cc|cpp|cs|go|h|java|js|json|php|py|rb|rs|scala|sh|ts))"
)
LICENSE_KEYWORD_PATTERN = (
    "licen[cs]|copyright|rights reserved|public domain|redistribut|permission"
)
UNKNOWN = "unknown"

_WORD_PATTERN = r"[a-z]+|[0-9]+(?:\.[0-9]+)?|\p{L}+"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?]) "
_PARAGRAPH_BREAK_PATTERN = r"\n\s*\n"
_NOTICE_BREAK = "\n"
_MIN_KNOWN_SHARE = 0.6
_HEADER_PARAGRAPHS = 3
_SUBSTANTIAL_WORDS = 20


@dataclass(frozen=True)
class Thresholds:
    """Minimum cosine similarity for each kind of text.

    The best licence must also beat the runner-up by more than ``margin * (1 - cosine)``, so weaker
    matches require a larger gap.
    """

    title: float = 0.95
    whole: float = 0.8
    notice: float = 0.5
    margin: float = 0.5


def scan_licenses(
    files: DataFrame,
    templates: Templates | None = None,
    titles: Templates = TITLES,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Detect each file's licence from its ``path`` and ``text``.

    Adds ``license``, ``similarity``, ``license_path`` and ``inherited``, all null if no licence is
    found. ``templates`` are (licence, text) pairs and default to `standard_templates`.

    The licence is `UNKNOWN` if two licences match about equally well, or if a licence file has
    terms that match no template. `UNKNOWN` is inherited too, so unrecognised terms never fall back
    to a licence higher in the tree. Multiple matches in a text or directory are ranked by type
    (title, grant, unknown licence, bare reservation of rights), then by highest similarity, then
    by name.

    A null or empty text can only inherit a licence, and a row with a null path cannot inherit.
    Texts are never truncated, and are shuffled only if the caller keeps the column. Returns one
    row per input row, including duplicates; empty input gives empty output.
    """
    digest_col, directory_col, own_match_col, inherited_col, weight_col = (
        unique_column_name() for _ in range(5)
    )
    matches = materialize(
        _match_files(files, templates or standard_templates(), titles, thresholds)
    )
    declared = matches.select("digest", "match", "copies").toDF(
        digest_col, own_match_col, weight_col
    )
    inherited = materialize(_resolve_inherited_licenses(files, matches)).toDF(
        directory_col, inherited_col, weight_col
    )
    joined = files.withColumns(
        {digest_col: _file_digest(), directory_col: _parent_directory()}
    )
    for lookup, join_key in [(declared, digest_col), (inherited, directory_col)]:
        joined = join_skewed_lookup(
            joined, lookup, join_key, weight_col, col(digest_col)
        ).drop(weight_col)
    resolved_match = coalesce(col(own_match_col), col(inherited_col)["match"])
    has_own_match = col(own_match_col).isNotNull()
    columns = {
        "license": resolved_match["license"],
        "similarity": F.abs(resolved_match["distance"]),
        "license_path": when(has_own_match, col("path")).otherwise(
            col(inherited_col)["path"]
        ),
        "inherited": when(resolved_match.isNotNull(), ~has_own_match),
    }
    return joined.withColumns(columns).drop(
        digest_col, directory_col, own_match_col, inherited_col
    )


def match_templates(texts: DataFrame, templates: Templates) -> DataFrame:
    """Return the best ``license``, its ``cosine`` and ``margin`` for each ``unit``'s ``text``."""
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    templates_df = create_local_table(
        texts.sparkSession, template_rows, "template int, license string, text string"
    )
    idf = log(1 + len(templates) / count("*").over(Window.partitionBy("term")))
    template_terms = _term_counts(templates_df, "template").withColumn("idf", idf)
    tf_idf = col("tf") * col("idf")
    normalised_tf_idf = tf_idf / sqrt(
        F.sum(tf_idf**2).over(Window.partitionBy("template"))
    )
    vectors = materialize(
        template_terms.withColumn("share", normalised_tf_idf).join(
            templates_df.drop("text"), "template"
        )
    )

    # Out-of-vocabulary terms, such as a holder's name, get the IDF of a term in every template.
    terms = (
        _term_counts(texts, "unit")
        .join(
            broadcast_if_small(vectors.select("term", "idf").distinct()), "term", "left"
        )
        .fillna(math.log(2), ["idf"])
        .select("unit", "term", tf_idf.alias("weight"))
        .withColumn(
            "norm", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("unit")))
        )
    )
    cosine = F.round(F.sum(col("weight") * col("share") / col("norm")), 9).alias(
        "cosine"
    )
    matched_terms = terms.join(broadcast_if_small(vectors), "term")
    template_scores = matched_terms.groupBy("unit", "license", "template").agg(cosine)
    license_scores = template_scores.groupBy("unit", "license").agg(
        F.max("cosine").alias("cosine")
    )
    rank_window = Window.partitionBy("unit").orderBy(desc("cosine"), "license")
    margin = col("cosine") - lead("cosine", default=0.0).over(rank_window)
    ranked = license_scores.withColumns(
        {"margin": margin, "rank": row_number().over(rank_window)}
    )
    return ranked.filter("rank = 1").drop("rank")


def _file_digest() -> Column:
    """Hash the path and text into a file key, so identical texts at different paths differ."""
    return md5(concat_ws("\0", "path", sanitise_text()))


def _parent_directory() -> Column:
    """Return the directory of ``path`` without empty segments; the root is the empty string."""
    parts = array_remove(split(regexp_replace("path", "[^/]*$", ""), "/"), "")
    return array_join(parts, "/")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _term_counts(texts: DataFrame, key: str) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each unigram and bigram in ``text``."""
    words = col("words")
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    terms = texts.select(key, _extract_words(lower("text")).alias("words")).select(
        key, explode(concat(words, bigrams)).alias("term")
    )
    return terms.dropna().groupBy(key, "term").agg((1 + log(count("*"))).alias("tf"))


def _extract_text_units(files: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Extract each ``text`` to match, with its ``kind``, file digest and any licence file ``path``."""

    def mask_non_legal_sentence(sentence: Column) -> Column:
        words = _extract_words(sentence)
        n_known_words = size(F.filter(words, lambda word: word.isin(vocabulary)))
        is_legal_text = sentence.rlike(LICENSE_KEYWORD_PATTERN) | (
            n_known_words >= _MIN_KNOWN_SHARE * size(words)
        )
        return when(is_legal_text, sentence).otherwise(_NOTICE_BREAK)

    def tag_with_kind(kind: str, texts: Column) -> Column:
        return transform(
            texts, lambda t: struct(lit(kind).alias("kind"), t.alias("text"))
        )

    lower_text = lower(sanitise_text())
    is_license_file = col("path").rlike(LICENSE_FILE_PATTERN)
    sentences = transform(
        split(lower_text, _SENTENCE_BREAK_PATTERN), mask_non_legal_sentence
    )
    passages = split(array_join(sentences, " "), _NOTICE_BREAK)
    notices = array_distinct(
        F.filter(passages, lambda passage: passage.rlike(LICENSE_KEYWORD_PATTERN))
    )
    paragraphs = array_remove(split(lower_text, _PARAGRAPH_BREAK_PATTERN), "")
    header = F.slice(paragraphs, 1, _HEADER_PARAGRAPHS)
    license_file_units = concat(
        tag_with_kind("whole", array(lower_text)), tag_with_kind("title", header)
    )
    units = when(is_license_file, license_file_units).otherwise(
        tag_with_kind("notice", notices)
    )
    return (
        files.filter(is_license_file | lower_text.rlike(LICENSE_KEYWORD_PATTERN))
        .withColumns({"digest": _file_digest(), "units": units})
        .select(
            "digest", when(is_license_file, col("path")).alias("path"), inline("units")
        )
        .withColumn("unit", md5(concat("kind", "text")))
    )


def _match_files(
    files: DataFrame, templates: Templates, titles: Templates, thresholds: Thresholds
) -> DataFrame:
    """Return the best ``match`` for each file that has one. Match structs sort best first."""
    vocabulary = sorted(
        {w for _, text in templates for w in re.findall(r"[\w.]*\w", text.lower())}
    )
    units = materialize(_extract_text_units(files, vocabulary))
    texts = materialize(
        units.groupBy("unit", "kind", "text").agg(count("*").alias("uses"))
    )
    best_matches = match_templates(texts.filter("kind != 'title'"), templates).union(
        match_templates(texts.filter("kind = 'title'"), titles)
    )
    kind = col("kind")
    cosine = coalesce("cosine", lit(0.0))
    text = col("text")
    min_cosine = when(kind == "title", thresholds.title).when(
        kind == "whole", thresholds.whole
    )
    meets_threshold = cosine >= min_cosine.otherwise(thresholds.notice)
    has_terms = text.rlike(LICENSE_KEYWORD_PATTERN) | (
        regexp_count(text, lit(_WORD_PATTERN)) >= _SUBSTANTIAL_WORDS
    )
    is_unambiguous = meets_threshold & (
        col("margin") > thresholds.margin * (1 - cosine)
    )
    license_name = when(is_unambiguous, col("license")).when(
        meets_threshold | (kind == "whole") & has_terms, UNKNOWN
    )
    fallback_tier = when(license_name == NO_GRANT, 3).when(license_name == UNKNOWN, 2)
    tier = fallback_tier.otherwise((kind != "title").cast("int"))
    match = struct(
        tier.alias("tier"), (-cosine).alias("distance"), license_name.alias("license")
    )
    classified = texts.join(best_matches, "unit", "left").filter(
        license_name.isNotNull()
    )
    unit_matches = materialize(classified.select("unit", "uses", match.alias("match")))
    matched = join_skewed_lookup(
        units, unit_matches, "unit", "uses", col("digest")
    ).dropna(subset="uses")
    copies = count("*").alias("copies")
    return matched.groupBy("digest", "path").agg(F.min("match").alias("match"), copies)


def _resolve_inherited_licenses(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the nearest licence file's match and path, and the file count, for each directory.

    Directories with no licence file at or above them are omitted. Counts exclude subdirectories.
    """
    directory_licenses = (
        matches.filter("path IS NOT NULL")
        .groupBy(_parent_directory().alias("ancestor"))
        .agg(F.min(struct("match", "path")).alias("source"))
    )
    parts = array_remove(split("directory", "/"), "")
    depths = sequence(lit(0), size(parts))
    ancestors = transform(
        depths, lambda depth: array_join(F.slice(parts, 1, depth), "/")
    )
    directories = files.groupBy(_parent_directory().alias("directory")).count().dropna()
    directory_ancestors = directories.select(
        "*", posexplode(ancestors).alias("depth", "ancestor")
    )
    licensed_ancestors = directory_ancestors.join(
        broadcast_if_small(directory_licenses), "ancestor"
    )
    return licensed_ancestors.groupBy("directory").agg(
        max_by("source", "depth"), F.max("count")
    )
