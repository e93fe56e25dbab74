"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import ARROW_TYPES

DOCUMENT_SCHEMA = "doc_id bigint, text string"
LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SYLLABLES = "ta ri mo ne su ka lé do vi ßa".split()
VOCABULARY = [a + b + c for c in ["", *SYLLABLES] for b in SYLLABLES for a in SYLLABLES]


def generate_text(seed, num_words, vocabulary=VOCABULARY):
    """Generate a text of `num_words` words sampled from a Zipf distribution."""
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=num_words))


def replace_random_words(text, seed, num_replacements):
    """Replace `num_replacements` randomly chosen words with random strings."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
    return " ".join(words)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark, schema, records):
    columns = map(str.split, schema.split(","))
    arrow_schema = pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in records], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def add_conflicting_columns(df, names):
    """Add columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in names.split()})


def read_sample_rows(data_dir, table, *columns):
    arrow_table = pq.read_table(
        data_dir / "sf0.001" / f"{table}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def collect_by_id(df):
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}
