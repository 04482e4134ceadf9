"""Small corpora for the tests. All text is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.parquet as pq

Docs = list[tuple[int | None, str | None]]

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "key",
        "text_hash",
        "shard",
        "bucket",
        "node",
        "words",
        "lines",
        "runs",
        "rank",
        "ids",
        "length",
    ),
    *("kept", "score", "count", "host", "wrapper", "_place", "odd.name"),
)
# Null and duplicate ids, null and empty texts, duplicate rows, and unusual characters.
EDGE_CASE_ROWS: Docs = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (None, None),
    (None, "a row without any id at all"),
    (9004, "the very same row comes twice"),
    (9004, "the very same row comes twice"),
    (9005, "one id with this text"),
    (9005, "one id with another text"),
    (-(2**63), "the smallest id"),
    (2**63 - 1, "the largest id"),
    (9006, "nul\x00byte no\xa0break É 😀 漢字 \x1c \x85  "),
    (9007, "x" * 5000),
]
SYLLABLES = {
    "aa": "ka ki ku ta ti na ni ma",
    "bb": "sch ung ber eit ö ach ge ti",
    "cc": "ción ue os ar ñ la do na",
}
_TYPES = {
    "doc_id": pa.int64(),
    "page_id": pa.int64(),
    "item_id": pa.int64(),
    "n_chars": pa.int64(),
}


def write_table(
    folder: Path,
    name: str,
    columns: tuple[str, ...],
    rows: list[tuple],
    num_files: int = 3,
) -> str:
    """Write rows round-robin to Parquet files, adding all `CONFLICTING_COLUMNS`, and return the table's path."""
    path = folder / f"{name}.parquet"
    path.mkdir()
    schema = pa.schema(
        {
            column: _TYPES.get(column, pa.string())
            for column in (*columns, *CONFLICTING_COLUMNS)
        }
    )
    for part in range(num_files):
        records = [
            dict(zip(schema.names, (*row, *CONFLICTING_COLUMNS)))
            for row in rows[part::num_files]
        ]
        pq.write_table(pa.Table.from_pylist(records, schema), path / f"{part}.parquet")
    return str(path)


def read_sample_rows(folder: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Generate `count` random words from a synthetic vocabulary."""
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def generate_language_text(rng: random.Random, lang: str, num_bytes: int) -> str:
    """Generate about `num_bytes` bytes of text in a synthetic language."""
    text = ""
    while len(text.encode()) < num_bytes:
        text += "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) + " "
    return text


def words_of(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z only, treating null as an empty string."""
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of `n` consecutive words."""
    return list(zip(*(words[start:] for start in range(n))))
