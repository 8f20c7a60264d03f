"""Small synthetic document datasets for tests."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document fingerprint component_id count score word seed item line hashes marks row first "
    "held_out is_target log_weight kept positive n_tokens payload sha1 keeper _salt _pieces"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "  leading and  doubled   spaces \n\n",
    "İstanbul ΟΔΟΣ straße été ﬁn ǅ",
    "no break　 wide\u0085 next\x1c file  line",
    "日本語のテキスト 🙂🙂 \U0010ffff \x00 nul",
    "it's we'll 'RE 1234 ½ !!!'s </w> <|endoftext|>x <|ENDOFTEXT|> <0x41> <s> ▁mark",
    "a" * 5000,
]


def generate_text(seed, num_words, vocabulary=5000):
    """Generate random words. With the default vocabulary, texts are unlikely to share a phrase."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) pairs or an equivalent dict."""
    rows = list(rows.items() if isinstance(rows, dict) else rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def make_edge_case_rows():
    """Return edge-case texts, a very long text, a duplicate row, a duplicate ID, and null IDs."""
    duplicate_row = (100, generate_text("repeated", 30))
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (99, generate_text("long", 400_000)),
        duplicate_row,
        duplicate_row,
        (101, generate_text("first", 30)),
        (101, generate_text("second", 30)),
        (None, generate_text("nameless", 30)),
        (None, None),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("other") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def read_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def to_row_multiset(df, *columns):
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))
