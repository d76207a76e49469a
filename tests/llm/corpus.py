"""Small synthetic corpora with duplicates, shared passages and edge-case rows."""

import os
import random
import re
import string

import duckdb
from tokenizers import Tokenizer

from wardlens.operators.frames import create_small_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Leading and\ttrailing\r\nblanks  ",
    "ÉCOLE école İstanbul ǅ 😀  no break space 日本語のテキスト",
    "nul\x00inside \x1c separator nul\x00",
    "x" * 5000,
    "echo " * 700,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "block row kept spans segment bit row_key words length offset rank component_id `a.b`"


def documents(spark, rows):
    return create_small_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in CONFLICTING_COLUMNS.split())
    )


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


class TextGenerator:
    """Generates text from a random vocabulary with Zipf-like word frequencies."""

    def __init__(self, seed, vocabulary=3000, letters="abcdefghiklmnoprstuwé"):
        self.draw = random.Random(seed)
        self.words = [
            "".join(
                self.draw.choices(
                    letters, k=self.draw.randint(2, 4 if rank < 30 else 11)
                )
            )
            for rank in range(vocabulary)
        ]
        self.weights = [1 / (rank + 2) for rank in range(vocabulary)]

    def prose(self, num_words):
        words = self.draw.choices(self.words, self.weights, k=num_words)
        return " ".join(
            word + self.draw.choices(["", ",", "."], [17, 1, 2])[0] for word in words
        )

    def edited(self, text, num_edits):
        words = text.split(" ")
        for _ in range(num_edits):
            words[self.draw.randrange(len(words))] = self.draw.choice(self.words)
        return " ".join(words)


def generate_corpus_with_duplicates(seed, originals=60):
    """Return (doc_id, text) rows with sparse, unordered IDs, some of them negative."""
    generator = TextGenerator(seed)
    rng = generator.draw
    shared_passage = generator.prose(60)
    shared_line = generator.prose(10)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "echo " * 30, generator.prose(20_000)]
    for _ in range(originals):
        parts = [
            generator.prose(rng.randint(3, 150)),
            shared_passage * (rng.random() < 0.4),
            shared_line,
        ]
        texts.append("\n".join(rng.sample(parts, 3)))
    texts += [
        generator.edited(rng.choice(texts[19:]), rng.randint(0, 6))
        for _ in range(originals)
    ]
    texts += [generator.edited(texts[-1], rng.randint(0, 5)) for _ in range(originals)]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def connect_corpus_tables(source_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{source_dir}/{table}.parquet')"
        )
    return connection


def tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(texts, end_id, filename="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_file(tokenizer_path(filename))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
