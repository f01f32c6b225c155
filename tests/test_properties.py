"""Properties checked against plain-Python versions on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatguard.functions.text import clean_text, tokens

ALPHABET = st.sampled_from(list("ab ,?!") + ["\t", "\n", "\r", "\x0b", "\x0c", "\x00", "\x07", "\x7f",
                                              " ", "\u0085", "​", "é", "«"])
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12)), min_size=1, max_size=30)
SPACE = " \t\n\x0b\x0c\r"


def python_tokens(text):
    if text is None or (text and all(c in SPACE for c in text)):
        return []
    words = re.split(r"[ \t\n\x0b\x0c\r]+", text.rstrip(SPACE))
    return words


def python_clean(text):
    if text is None:
        return None
    kept = "".join(c for c in text if not (ord(c) < 32 and c not in "\t\n\r" or ord(c) == 127))
    return kept.replace(" ", " ")


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=TEXTS)
def test_tokens_and_cleaning_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.select("i", tokens(F.col("t")).alias("w"), clean_text(F.col("t")).alias("c"),
                    clean_text(clean_text(F.col("t"))).alias("cc")).orderBy("i").collect()
    for row, text in zip(got, texts):
        assert row.w == python_tokens(text)
        assert row.c == python_clean(text) == row.cc
