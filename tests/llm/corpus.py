"""Synthetic text in artificial languages, and the edge-case rows that every operator must handle."""

import random
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemart.sources.local_rows import create_local_df

COLUMNS = ("doc_id", "text", "lang", "source")
SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "north": "sk ør fj ing vik hav en str um",
    "south": "la ci ón ma ri zo ña be tu",
    "east": "ка ро ми ст на же ло ви да",
}
_WORDS = {
    lang: [
        "".join(parts)
        for count in (1, 2, 3)
        for parts in product(syllables.split(), repeat=count)
    ]
    for lang, syllables in _SYLLABLES.items()
}
_ZIPF_CUM_WEIGHTS = list(
    accumulate(1 / (rank + 3) for rank in range(len(_WORDS["north"])))
)
LANGUAGES = tuple(_SYLLABLES)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """size count words pairs start end key row spans score lang_pred copies copy weight label original
    found window item signature others text_hash masked turn best _key_hash a.b""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "north") -> str:
    return " ".join(
        rng.choices(_WORDS[lang], cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("qwxyz", k=8))
    return " ".join(words)


def make_edge_case_rows(first_id: int = 10_000) -> list[tuple]:
    """Build rows with nulls in every column, blank and very long texts, a very long word, duplicates and extreme ids."""
    rng = random.Random(99)
    duplicate_text = generate_text(rng, 40, "south")
    texts = [
        None,
        "",
        " \t\r\n",
        "x",
        "1234 !!",
        "\0 \N{ROCKET}\N{NO-BREAK SPACE}é",
        "w" * 70_000,
        duplicate_text,
        duplicate_text,
    ]
    rows = [
        (first_id + index, text, None, None)
        for index, text in enumerate([*texts, generate_text(rng, 120_000)])
    ]
    duplicate_row = (first_id + 50, generate_text(rng, 30), "north", "web")
    extreme_id_rows = [
        (-(2**63), generate_text(rng, 20), "north", ""),
        (2**63 - 1, generate_text(rng, 20), "north", "web"),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        *extreme_id_rows,
        (None, generate_text(rng, 20), "north", "web"),
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls and adding a column for each conflicting name."""
    df = create_local_df(spark, (dict(zip(COLUMNS, row)) for row in rows), SCHEMA)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))


def get_texts_with_ids(rows: Iterable[Sequence]) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]
