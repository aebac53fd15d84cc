"""Small test corpora. All texts are synthetic."""

import os
import random
import string
from pathlib import Path

from pyspark.sql.functions import create_map, lit

from pacelake.session import create_local_df

# Edge cases for chunking, splitting and decoding.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's they'RE we'll  I'd've 'tis ''s 's",
    "a  b   c \n\n d\n \ne \t f  ",
    "x y  z   w　 \u0085v \x1c u\x00 \x00",
    "ÀÉ Straße İstanbul ǅ naïve é ٣٤ ½ Ⅷ 12,345.67 x1y2",
    "日本語のテキスト、 ひらがな 😀👩‍👩‍👧 �﻿",
    "before<|endoftext|>after  <|endoftext|> \n\n<|endoftext|><|endoftext|> <|endoftext",
    "a" * 5000 + " " * 300 + "=" * 1000,
]
# Names that the operators use for their output and intermediate columns.
CLASHING_NAMES = "identity row rank rest node keeper size copies kept score document repeats key _salt _rank".split()


def tokenizer_path(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def words(seed, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def make_text(seed, count):
    return " ".join(words(seed, count))


def documents(spark, rows):
    """Build a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` rows, plus columns with colliding names."""
    df = create_local_df(
        spark,
        [(*row, None)[:3] for row in rows],
        "doc_id long, text string, source string",
    )
    extra_columns = dict.fromkeys(CLASHING_NAMES, lit("extra")) | {
        "odd name.1": create_map(lit(1), lit(2))
    }
    return df.withColumns(extra_columns).repartition(3)
