"""Small synthetic test corpora, including deliberate edge cases."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.llm.common.invented_prose import generate_sentence

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "a",
    "It's  3.14, they'll say.\n\n\tDon't   'S stop  ",
    "nul\x00byte \x1c\x1d \x0b\x0c end\x7f",
    "no\u00a0 break\u2003 em\u3000 wide\u0085 next\u2028 line \u1680 x",
    "Ünïcödé É e\u0301 ΟΔΟΣ İstanbul ß \u017f \u212a 上海市 🙂🙂 ½ ٣",
    "a <|endoftext|> b<|startoftext|>c <|ENDOFTEXT|>,<|endoftext|>",
    "x" * 3000 + " " + "=" * 700 + " " * 300 + "ab" * 500,
    "\ufeffmark, \ufffd.",
]


def prose(seed, n_sentences=8):
    rng = Random(seed)
    return " ".join(generate_sentence(rng) for _ in range(n_sentences))


def make_edge_case_rows():
    """Build rows with edge-case texts, a very long text, a duplicate row and ID, and a null ID."""
    long_text = "\n".join(prose(seed, 60) for seed in range(700))
    texts = [*EDGE_CASE_TEXTS, long_text, prose(-1)]
    rows = list(enumerate(texts))
    return [*rows, rows[-1], (rows[-1][0], prose(-2000)), (None, prose(-3000))]


def documents(spark, rows, partitions=3):
    table = pa.Table.from_pylist(
        [{"doc_id": i, "text": text} for i, text in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def write_corpus(folder, rows):
    """Write ``rows`` as both the documents and pages tables, with empty labels and embeddings."""
    ids, texts = ([row[column] for row in rows] for column in range(2))
    ids = pa.array(ids, pa.int64())
    texts = pa.array(texts, pa.string())
    nulls = pa.nulls(len(rows), pa.string())
    tables = {
        "documents": pa.table(
            {
                "doc_id": ids,
                "text": texts,
                "lang": nulls,
                "source": nulls,
                "n_chars": ids,
            }
        ),
        "pages": pa.table({"page_id": ids, "url": nulls, "html": texts}),
        "labels": pa.schema(
            {"doc_id": pa.int64(), "quality": pa.int32()}
        ).empty_table(),
        "embeddings": pa.schema(
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
        ).empty_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def encode_utf8(text):
    return (text or "").encode()
