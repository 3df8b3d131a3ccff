"""Synthetic text and column helpers for the corpus tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SYLLABLES = "an ba co de el fi go hu in jo ka li mo nu or pa qui ra so tu".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block row_key doc own_id own_key n_words kept kept_text has_text carried_0 spans masked score ids n_tokens
    n_bytes size slot part weight position scope x copy cluster piece component_id rank length vector
    leaf digest tree witness root space node row n_links n_features bucket group_size
""".split()


def prose(seed: int, length: int) -> str:
    """Generate ``length`` random words. Texts from different seeds share no long n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' own columns or require escaping."""
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b `c`"]
            if name not in df.columns
        )
    )
