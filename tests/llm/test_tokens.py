"""Sequence packing and token files, checked against tokenizing each full text separately."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from loanstream.llm import packing, queries
from loanstream.llm.packing import SequenceCapacity
from loanstream.llm.token_files import TokenFileLayout, TokenFiles
from loanstream.llm.tokens import Encoder
from loanstream.runtime.settings import session_settings
from tests.builders import collect_sorted_tuples
from tests.llm.corpus import (
    TOKENIZER,
    checksum,
    documents,
    make_edge_case_rows,
    prose,
    make_corpus_df,
    token_ids,
    add_conflicting_columns,
)


@pytest.mark.parametrize("name", [TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    texts = [text or "" for _, text, *_ in make_edge_case_rows()[:-1]] + [
        "a ́b c'\n's İ"
    ]
    for _ in range(2):
        ids, offsets = Encoder.from_file(name, 7).encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [token_ids(text, 7, name) for text in texts]


@pytest.mark.parametrize(
    "odd", ["\x01", "a\x01", "\x01\x01b", "\xa0", "\u0301", "<|endoftext|>"]
)
def test_edge_case_word_does_not_misalign_adjacent_token_ids(odd):
    # Synthetic words the encoder has not seen, enough of them to span several chunks.
    words = [f"Wort{len(odd)}{ord(odd[0])}-{i}." for i in range(4500)]
    texts = [*words[:300], odd, *words[300:], " ".join([odd, *words, odd])]
    ids, offsets = Encoder.from_file(TOKENIZER, 7).encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
    assert actual == [token_ids(text, 7) for text in texts]


def test_packing_places_every_token_once_without_gaps(spark):
    packed_df = packing.pack_documents(
        add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
        Encoder.from_file(TOKENIZER, 0),
    )
    expected = Counter()
    for doc_id, text, *_ in make_edge_case_rows():
        ids = token_ids(text, 0)
        for piece, start in enumerate(range(0, len(ids), 2048)):
            token_bytes = np.array(ids[start : start + 2048], "<u4").tobytes()
            expected[doc_id, piece, start, token_bytes] += 1
    assert (
        Counter(
            collect_sorted_tuples(packed_df, "doc_id", "piece", "start", "token_ids")
        )
        == expected
    )

    sequence_bytes = defaultdict(bytes)
    for sequence_id, offset, ids in collect_sorted_tuples(
        packed_df.coalesce(1), "sequence_id", "offset", "token_ids"
    ):
        assert 4 * offset == len(sequence_bytes[sequence_id])
        sequence_bytes[sequence_id] += ids
    assert max(map(len, sequence_bytes.values())) == 4 * 2048
    assert (
        dict(
            collect_sorted_tuples(
                packing.assemble_sequences(packed_df), "sequence_id", "token_ids"
            )
        )
        == sequence_bytes
    )


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_respects_token_piece_and_attention_limits(rule):
    capacity = SequenceCapacity(
        tokens=100, pieces=5, attention=3000, weights=(1, 1, 1), rule=rule
    )
    lengths = np.sort(np.random.default_rng(0).integers(1, 55, 500))[::-1]
    sequence_ids, _ = packing.best_fit(lengths, capacity)
    for demand, limit in [(lengths, 100), (lengths**0, 5), (lengths**2, 3000)]:
        usage = np.bincount(sequence_ids, demand)
        assert 0.95 * limit <= usage.max() <= limit
    with pytest.raises(ValueError):
        packing.best_fit(np.array([55]), capacity)


def reference_best_fit_packing(pieces, capacity):
    """Assign each (doc_id, piece, length) a sequence and offset using brute-force best fit."""
    limits, sequences, placements = (
        (capacity.tokens, capacity.pieces, capacity.attention),
        [],
        [],
    )
    for piece in sorted(pieces, key=lambda piece: (-piece[2], piece)):
        demand, costs = (piece[2], 1, piece[2] ** 2), {}
        for sequence_id, sequence in enumerate(sequences):
            lengths = [length for *_, length in (*sequence, piece)]
            usage = (sum(lengths), len(lengths), sum(length**2 for length in lengths))
            remaining = [limit - amount for limit, amount in zip(limits, usage)]
            if min(remaining) >= 0 and piece not in sequence:
                factors = remaining if capacity.rule == "norm" else demand
                terms = zip(capacity.weights, remaining, factors, limits)
                costs[sequence_id] = sum(
                    Fraction(w) * a * b / limit**2 for w, a, b, limit in terms
                )
        best_id = min(costs, key=costs.get, default=len(sequences))
        sequences += [[]] * (best_id == len(sequences))
        placements.append(
            (*piece, best_id, sum(length for *_, length in sequences[best_id]))
        )
        sequences[best_id].append(piece)
    return sorted(placements)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_matches_reference_best_fit_and_separates_duplicates(spark, rule):
    capacity = SequenceCapacity(
        tokens=128, pieces=4, attention=4096, weights=(1, 2, 4), rule=rule
    )
    rows = [(n % 150, 0, 1 + n % 150 * 37 % 60) for n in range(240)]
    pieces_df = make_corpus_df(spark, rows, "doc_id long, piece int, length long")
    assert collect_sorted_tuples(
        packing.pack_pieces(pieces_df, 1, capacity)
    ) == reference_best_fit_packing(rows, capacity)


def test_shards_are_contiguous_and_duplicates_get_separate_sequences(spark):
    rows = [(n // 2, prose(n // 2, 30), "en", "web") for n in range(200)]
    docs_df = make_corpus_df(spark, rows).coalesce(1)
    encoder = Encoder.from_file(TOKENIZER, 0)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        packed_df = packing.pack_documents(docs_df, encoder, shard_bytes=1)
        actual = collect_sorted_tuples(packed_df, "row_no", "doc_id", "sequence_id")
    assert [row[:2] for row in actual] == [(n, n // 2) for n in range(200)]
    assert len({row[1:] for row in actual}) == 200
    sequence_shards = {(sequence_id, row_no // 50) for row_no, _, sequence_id in actual}
    assert len(sequence_shards) == len(dict(sequence_shards)) <= 16


def test_best_fit_uses_weights_to_choose_among_feasible_sequences():
    def get_last_piece_sequence_id(weights):
        capacity = SequenceCapacity(tokens=10, pieces=3, attention=100, weights=weights)
        return packing.best_fit(np.array([8, 4, 3, 1]), capacity)[0][-1]

    assert (
        get_last_piece_sequence_id((1, 0, 0)),
        get_last_piece_sequence_id((0, 1, 0)),
    ) == (0, 1)


def test_packing_breaks_ties_independently_of_input_order(spark):
    rows = [(doc_id, 0, 600 + doc_id % 3) for doc_id in range(60)]
    input_dfs = [
        make_corpus_df(spark, r, "doc_id long, piece int, length long")
        for r in (rows, rows[::-1])
    ]
    first, second = (
        collect_sorted_tuples(packing.pack_pieces(df.repartition(3), 2))
        for df in input_dfs
    )
    assert first == second


def test_corpus_packs_into_near_optimal_sequence_count(spark, data_dir):
    actual = collect_sorted_tuples(queries.packed_pieces(spark, data_dir))
    expected = []
    for doc_id, text in collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    ):
        ids = token_ids(text, 0)
        pieces = (ids[start : start + 2048] for start in range(0, len(ids), 2048))
        expected += [
            (doc_id, n, 2048 * n, len(p), checksum(p)) for n, p in enumerate(pieces)
        ]
    assert [row[:5] for row in actual] == expected
    min_sequences = math.ceil(sum(row[3] for row in actual) / 2048)
    assert len({row[5] for row in actual}) <= min_sequences + 2


def test_token_files_round_trip_in_doc_id_order(spark, data_dir):
    texts = collect_sorted_tuples(
        queries.read_corpus_table(spark, data_dir), "doc_id", "text"
    )
    encoded_docs = [token_ids(text, 1) for _, text in texts]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert collect_sorted_tuples(queries.stored_tokens(spark, data_dir)) == [
        (doc_id, start, len(token_ids), checksum(token_ids))
        for (doc_id, _), token_ids, start in zip(texts, encoded_docs, starts)
    ]


def test_token_files_preserve_edge_case_rows_and_support_span_reads(spark, tmp_path):
    files = TokenFiles(spark, str(tmp_path))
    files.write(
        add_conflicting_columns(make_corpus_df(spark, make_edge_case_rows())),
        Encoder.from_file(TOKENIZER, 1),
        files=4,
    )
    stored_rows = collect_sorted_tuples(files.read(), "start", "doc_id", "token_ids")
    assert [doc_id for _, doc_id, _ in stored_rows] == [
        None,
        -9,
        1,
        2,
        3,
        5,
        6,
        6,
        7,
        7,
        2**62,
    ]
    assert Counter((doc_id, *ids) for _, doc_id, ids in stored_rows) == Counter(
        (doc_id, *token_ids(text, 1)) for doc_id, text, *_ in make_edge_case_rows()
    )
    all_tokens = [token for *_, ids in stored_rows for token in ids]
    for start, stop in [
        (0, 1),
        (150, 1500),
        (len(all_tokens) - 3, len(all_tokens) + 9),
        (5, 5),
    ]:
        span_rows = collect_sorted_tuples(
            files.read_span(start, stop), "start", "token_ids"
        )
        assert [token for _, ids in span_rows for token in ids] == all_tokens[
            start:stop
        ]


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, capsys, encoding, stored_as
):
    docs_df = documents(spark, [prose(seed, 50 + seed % 250) for seed in range(400)])
    files = TokenFiles(spark, str(tmp_path))
    layout = TokenFileLayout(encoding, row_group_bytes=64 << 10, page_rows=16)
    files.write(docs_df, Encoder.from_file(TOKENIZER, 1), layout, files=1)
    footer = pq.read_metadata(next(tmp_path.glob("tokens/*.parquet")))
    id_column, *_, token_column = map(
        footer.row_group(0).column, range(footer.num_columns)
    )
    assert footer.num_row_groups > 1
    assert stored_as in token_column.encodings
    assert id_column.has_column_index and token_column.has_offset_index

    files.read().filter("doc_id = 7").select("start").explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    empty_df = make_corpus_df(spark, [])
    encoder = Encoder.from_file(TOKENIZER, 0)
    files = TokenFiles(spark, str(tmp_path))
    files.write(empty_df, encoder)
    assert files.read().isEmpty() and files.read_span(0, 9).isEmpty()
    assert packing.pack_documents(empty_df, encoder).isEmpty()
