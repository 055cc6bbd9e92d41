"""Small synthetic corpora, including the edge cases that every operator must handle."""

import random
import re

SCHEMA = "doc_id bigint, text string"

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\n "),
    (9004, "One"),
    (9005, "Ünï ÇÖDE joined 漢字 é 😀 İ ΟΔΟΣ. tab\tfeed\fvertical\vend\r\n\x00 nul"),
    (9006, "a repeated row with quite a few words in it\nand a second line"),
    (9006, "a repeated row with quite a few words in it\nand a second line"),
    (9007, "one id with two texts"),
    (9007, "and here stands its other text"),
    (None, "a row that has no id at all"),
    (None, None),
    (-5, "ids may be negative"),
]


def prose(rng, n_words, vocab_size=3000):
    """Generate random words of two to ten letters with a Zipf-like frequency distribution."""
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(map(_make_word, word_ids))


def _make_word(number):
    length = min(2 + number.bit_length() * 2 // 3, 10)
    return "".join(random.Random(number).choices("abcdefghiklmnoprstu", k=length))


def apply_random_edits(rng, text, n_edits):
    """Apply up to `n_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words) or 1)
        replacement = [f"edit{rng.randrange(10**6)}"] * rng.randrange(2)
        words[pos : pos + rng.randrange(2)] = replacement
    return " ".join(words)


def corpus(n_docs=60, seed=0):
    """Return `n_docs` random documents, one very long document and the edge-case rows."""
    rng = random.Random(seed)
    texts = [
        "\n".join(prose(rng, rng.randrange(1, 60)) for _ in range(rng.randrange(1, 6)))
        for _ in range(n_docs)
    ]
    return [*enumerate(texts), (8000, prose(rng, 30_000)), *EDGE_CASE_ROWS]


def make_df(spark, rows, *extra_columns, schema=SCHEMA):
    """Build a three-partition DataFrame. Extra columns hold their own name, to detect collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in extra_columns))


def assert_columns_unchanged(rows, *columns):
    assert rows and all(row[name] == name for row in rows for name in columns)


def same_rows(actual, expected):
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
