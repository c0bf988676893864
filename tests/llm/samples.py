"""Helpers for building small synthetic test corpora."""

import random

from rulesift.sources.tables import create_local_table

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    block copies count digest end features first found group_size id ids keep_id key label lane
    lang_pred length lot n node payload piece range rank rate root row row_key score secrets shard
    size start tag target vector width
""".split()


def with_clashing_columns(df):
    return df.selectExpr(
        "*",
        *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    padded = [(*row, None)[:3] for row in rows]
    return create_local_table(spark, padded, "doc_id long, text string, source string")


def generate_prose(
    rng: random.Random, n_words: int, syllables=("an", "the", "or", "ing", "st", "el")
):
    """Generate sentences of synthetic words built from random syllables."""
    sentences = []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        n_words -= length
    return " ".join(sentences)
