"""A small test corpus covering edge-case rows. Both languages and all low-quality text are synthetic."""

from __future__ import annotations

import zlib
from itertools import product
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "ka": ["ka", "ki", "ro", "mu", "ta", "no", "shi"],
    "vé": ["vé", "lo", "ße", "дра", "bel", "ün", "zé"],
}
WORDS = {
    language: ["".join(parts) for n in (2, 3) for parts in product(syllables, repeat=n)]
    for language, syllables in SYLLABLES.items()
}

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
}

# Added to every table to test name collisions with the operators' internal columns.
CLASHING_COLUMNS = (
    "row score Epoch key length _lane _slice content label found n a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "12 34 ...",
    "x",
    "  Two  spaces,\r\nand <|endoftext|> 🚲 é\x00 İ'll.\x0b\x0cend ",
]


def generate_text(rng: Random, n_words: int, language: str = "ka") -> str:
    words = rng.choices(
        WORDS[language],
        [1 / (rank + 3) for rank in range(len(WORDS[language]))],
        k=n_words,
    )
    return " ".join(
        word + rng.choice([""] * 10 + [",", ".", ".\n"]) for word in words
    ).capitalize()


def corrupt_text(text: str) -> str:
    """Corrupt only the last 60 words, so the rest of a long text still looks clean."""
    words = text.split(" ")
    return " ".join(words[:-60] + [f"{word.upper()}###" for word in words[-60:]])


def generate_edge_case_documents() -> tuple[list[tuple], list[tuple]]:
    """Generate `documents` and `labels` rows. Half the documents share one source, and every seventh is corrupted."""
    rng, documents, labels = Random(1), [], []
    for doc_id in range(280):
        language = rng.choice(["ka", "ka", "vé"])
        is_clean = doc_id % 7 > 0
        text = generate_text(rng, rng.choice([20, 60, 150, 400]), language)
        source = rng.choice(["large"] * 4 + ["medium", "medium", "small", None])
        documents.append(
            (doc_id, text if is_clean else corrupt_text(text), language, source)
        )
        labels.append((doc_id, int(is_clean)))
    documents += [
        (300 + i, text, None, "small") for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    documents += [
        (-5, generate_text(rng, 12_000), "ka", "large"),
        (2**62, documents[1][1], *documents[1][2:]),
    ]
    documents += [
        documents[2],
        documents[2],
        (None, generate_text(rng, 30), "ka", None),
    ]
    return documents, [*labels, labels[1], (None, 1), (3, None), (10**6, 0)]


def is_held_out(doc_id: int | None, n_folds: int) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == 2


def table(name: str, rows: list[tuple]) -> pa.Table:
    result = pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )
    for column in CLASHING_COLUMNS:
        result = result.append_column(
            column, pa.array(["extra"] * len(rows), pa.string())
        )
    return result


def write_corpus(folder: Path, **tables: list[tuple]) -> str:
    """Write each corpus table to `folder` as two Parquet files. Omitted tables are written empty."""
    for name in SCHEMAS:
        (folder / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                table(name, tables.get(name, [])[part::2]),
                folder / f"{name}.parquet" / f"{part}.parquet",
            )
    return str(folder)


def run_corpus_sql(folder: str, query: str, **extra_tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        for name, arrow_table in extra_tables.items():
            conn.register(name, arrow_table)
        return conn.sql(query).fetchall()
