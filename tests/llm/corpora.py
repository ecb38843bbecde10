"""Builders for small document tables used in tests. All text is synthetic."""

import random

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "It's they'RE  we'll\n\n  x\u00a0y \u3000z \u2014 12 345.6 ½!",
    "Привет, мир! 你好 🙂🙂 e\u0301 \ufeff \x00\x1c\x85",
    "line\nline\n \n \nother\r\nother\nline",
    "a  <|endoftext|> b<|endoftext|><|endoftext|>s",
]


def generate_prose(seed: int, words: int) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)

    def generate_word() -> str:
        word_rng = random.Random(int(400 ** rng.random()))
        return "".join(word_rng.choices("aeioulnrstdé", k=word_rng.randint(2, 8)))

    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return (
        "".join(generate_word() + rng.choice(separators) for _ in range(words)).rstrip(
            " ,.\n"
        )
        + "."
    )


def generate_junk(seed: int, words: int) -> str:
    """Generate low-quality text by applying one of three noise patterns to prose."""
    tokens = generate_prose(seed, words).split()
    return [" | ".join(tokens), "!! ".join(tokens).upper(), "$$$ ".join(tokens)][
        seed % 3
    ]


def table(texts, ids=None, **extra_columns) -> pa.Table:
    ids = range(len(texts)) if ids is None else ids
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return pa.table(
        columns
        | {
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        }
    )


def documents(spark, texts, ids=None, **extra_columns):
    return spark.createDataFrame(table(texts, ids, **extra_columns)).repartition(3)


def with_clashing_columns(df, *names: str):
    """Add columns that collide with the operators' internal ones, plus a dotted name and a map."""
    common_names = [
        "row",
        "key",
        "_key",
        "id",
        "size",
        "count",
        "words",
        "x",
        "dotted.name",
    ]
    extra_exprs = [
        f"'extra' AS `{name}`" for name in dict.fromkeys([*common_names, *names])
    ]
    return df.selectExpr("*", *extra_exprs, "map('a', 1) AS attributes")
