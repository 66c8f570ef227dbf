"""Small test corpora. All text is synthetic."""

import random

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null, empty and blank text, a null id, a duplicate row, an id with two texts, special characters.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (None, "a text without an id"),
    (903, "the same row twice"),
    (903, "the same row twice"),
    (904, "one id"),
    (904, "with two texts"),
    (-(2**63), "ÄB c \x00 \x1c \U0001f600 İ"),
    (2**63 - 1, "word"),
]

# Column names that the operators also use.
CONFLICTING_COLUMNS = (
    "row key node doc bytes spans ids score shard slot epoch count size block bucket draw before "
    "component_id fingerprint domain label _range _amount _salt"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 500) -> str:
    """Generate random text with power-law word frequencies."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a multi-partition DataFrame with extra columns to test for name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    extra_cols = [
        f"'extra' AS `{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_cols)


def normalize_rows(rows):
    """Return the rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
