"""Corpus tables for tests. All languages, toxic words, pages and chat turns are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
    "conversations": pa.schema(
        {
            "conv_id": pa.int64(),
            "turn": pa.int64(),
            "role": pa.string(),
            "text": pa.string(),
        }
    ),
}
# Added to every written table to test for collisions with the operators' own column names.
CONFLICTING_COLUMNS = """blocked bucket component_id digest draw fingerprint found grade held_out host ids n_chars node offset
    part path position query_id rank rule score severity shard start task template vector verdict
    chunk count group kept n phrase run set signature word""".split()
SYLLABLES = {
    "ka": "ka ki ro mu na shi to".split(),
    "ol": "öl üm ber na gor vän to".split(),
    "zh": "жи да но мир".split(),
}
TOXIC_WORDS = ("blorp", "snarg", "grubnik")


def prose(lang, n_words, seed):
    rng = random.Random(f"{lang}:{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def make_arrow_table(name, records):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, record)) for record in records], SCHEMAS[name]
    )


def table(spark, name, records):
    return spark.createDataFrame(make_arrow_table(name, records))


def write_corpus(data_dir, **tables):
    """Write all corpus tables to ``data_dir`` as Parquet; omitted tables are written empty."""
    for name in SCHEMAS:
        arrow_table = make_arrow_table(name, tables.get(name, []))
        for column in CONFLICTING_COLUMNS:
            arrow_table = arrow_table.append_column(
                column, pa.array(["extra"] * len(arrow_table), pa.string())
            )
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read(data_dir, name):
    arrow_table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def to_sorted_tuples(rows):
    """Return the rows of a DataFrame or list as sorted tuples, with nulls first."""
    rows = (
        [tuple(row.values()) for row in rows.toArrow().to_pylist()]
        if hasattr(rows, "toArrow")
        else rows
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
