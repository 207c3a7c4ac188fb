"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import os
import random
import re
import string
import zlib
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from tests.builders import make_df

SCHEMA = "doc_id long, text string, lang string, source string"
LABEL_SCHEMA = "doc_id long, toxic int, quality int"
# Made-up insults.
INSULTS = ("grumbolt", "snarfle", "blighterous", "wazzock")
TOKENIZER = "word_bpe_49k.json"
# Column names the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "size",
    "times",
    "threshold",
    "shard",
    "n_words",
    "root",
    "a.b",
)


def prose(seed, words=60, letters=string.ascii_lowercase):
    """Generate ten-word sentences from a 2,000-word vocabulary built from the given letters."""
    rng = random.Random(seed)
    vocabulary = _generate_vocabulary(letters)
    sampled_words = rng.choices(vocabulary, k=words)
    return " ".join(
        word + "." * (position % 10 == 9) for position, word in enumerate(sampled_words)
    )


def abusive(seed, words=60):
    rng = random.Random(seed)
    tokens = split_words(prose(seed, words))
    for _ in range(3):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def replace_random_words(text, num_replacements, seed):
    """Replace ``num_replacements`` randomly chosen words with new ones."""
    words, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def documents(spark, texts, lang="en", source="web"):
    return make_corpus_df(
        spark, [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]
    )


def make_corpus_df(spark, rows, schema=SCHEMA):
    columns = [field.split()[0] for field in schema.split(", ")]
    return make_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def make_edge_case_rows():
    """Return rows with nulls in each column, empty and very long texts, and a duplicate row and ID."""
    return [
        (1, None, "en", "web"),
        (2, "", None, None),
        (3, " \t\n\x0b\x0c\r", "en", "web"),
        (None, prose(4), "en", "web"),
        (5, prose(5), None, None),
        (6, prose(6), "en", "news"),
        (6, prose(6), "en", "news"),
        (7, prose(7), "en", "news"),
        (7, prose(8), "en", "web"),
        (-9, "Ünï cödé é 😀 <|endoftext|> ΟΔΟΣ it's 12\x00\x1c.", "en", ""),
        (2**62, prose(9, 70_000), "en", "web"),
    ]


def add_conflicting_columns(df):
    return df.withColumns(
        {name: df["doc_id"].cast("string") for name in CONFLICTING_COLUMNS}
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def token_ids(text, eos_id, name=TOKENIZER):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def reference_connected_components(node_ids, edges):
    """Map each node ID to its connected component using minimum-label propagation."""
    component = {node: node for node in node_ids}
    while unmerged_edges := [(a, b) for a, b in edges if component[a] != component[b]]:
        for a, b in unmerged_edges:
            component[a] = component[b] = min(component[a], component[b])
    return component


@cache
def _tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / name))


@cache
def _generate_vocabulary(letters):
    rng = random.Random(letters)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(2000)]
