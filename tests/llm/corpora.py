"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.rows import frame

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ka lo mi nu pe ra si tu ve zo bi da"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    anchors copies count digest draw fold held_out host item_id key n_chars n_links origin quota
    rank row score size spans target template terms text_hash toxic rating weight""".split()


class TextGenerator:
    """Samples words built from the given syllables, skewed toward earlier vocabulary entries."""

    def __init__(self, seed: int = 0, syllables: str = SYLLABLES) -> None:
        self.random = random.Random(seed)
        syllable_groups = (
            self.random.choices(syllables.split(), k=2 + n % 3) for n in range(6000)
        )
        self.vocabulary = list(dict.fromkeys(map("".join, syllable_groups)))

    def words(self, num_words: int) -> list[str]:
        vocab_size = len(self.vocabulary)
        return [
            self.vocabulary[int(vocab_size ** self.random.random()) - 1]
            for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split()
        for index in self.random.sample(range(len(words)), num_edits):
            words[index] = self.random.choice(self.vocabulary)
        return " ".join(words)


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame and add conflicting columns. Rows may omit trailing fields."""
    return add_conflicting_columns(frame(DOCUMENT_SCHEMA, rows))


def make_numbered_documents(texts: Iterable[str | None]) -> DataFrame:
    return documents(enumerate(texts))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    missing_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, lit("x")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and IDs."""
    generator = TextGenerator(99)
    duplicate_row = (7, generator.text(40), "xx", "web")
    return [
        (1, None, None, None),
        (2, "", "xx", "web"),
        (3, " \t\n", "xx", ""),
        (4, generator.text(150_000), "xx", "books"),
        (5, "y" * 200_000, None, "books"),
        (6, "Ünï 漢字 😀 \x00 ’x’", "yy", None),
        duplicate_row,
        duplicate_row,
        (7, generator.text(30), "xx", "web"),
        (None, generator.text(20), "xx", "web"),
        (None, None, None, None),
        (-(2**63), "one", "xx", "web"),
        (2**63 - 1, "ONE", "xx", "web"),
    ]


def collect_doc_ids(rows: DataFrame | Iterable[tuple]) -> list:
    """Return the ``doc_id`` of every row in ascending order, nulls first."""
    rows = rows.select("doc_id").collect() if isinstance(rows, DataFrame) else rows
    return sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is not None, doc_id)
    )
