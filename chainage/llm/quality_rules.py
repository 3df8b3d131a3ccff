"""Rejecting documents whose make-up is far from that of their language and source.

Each text becomes a vector of six transformed statistics. Its robust Mahalanobis distance from the
bulk of its group sees odd combinations as well as odd values, and needs no threshold per language.
All of it runs as SQL functions, and texts are read once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainage.functions.expressions import aliased_columns
from chainage.llm.documents import join_decisions
from chainage.llm.robust_covariance import (
    chi_square_quantile,
    mixture_moments_sql,
    on_grid,
    fit_robust_covariance,
    with_mahalanobis_distance,
    with_precision,
)
from chainage.llm.runtime import store
from chainage.llm.text_statistics import compute_text_statistics
from chainage.operators.skew import skew_join

_ROW_KEY = "xxhash64(text, lang, source)"
_REPORTED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Narrowest first. JSON tells a null from any name, and a language from a source.
_SCOPES = "array(xxhash64(0, to_json(struct(lang, source))), xxhash64(1, to_json(struct(lang))), xxhash64(2))"


def _arcsine_ratio(part: str, whole: str) -> str:
    """The arcsine of the root gives small and large shares the same sampling noise."""
    return f"asin(sqrt({part} / greatest({whole}, 1)))"


# Each statistic with the spread that counts as ordinary even where a group shows none. Sound texts
# mostly repeat nothing, yet a few repeated lines or phrases do them no harm.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    _arcsine_ratio("n_symbols", "word_chars"): 0.05,
    _arcsine_ratio("n_capitals", "word_chars"): 0.05,
    _arcsine_ratio("n_nonletters", "word_chars"): 0.05,
    _arcsine_ratio("n_dup_lines", "n_lines"): 0.25,
    _arcsine_ratio("n_repeat_words", "n_words"): 0.25,
}


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    Fixed rules ask for ``min_words``, and for at most ``max_repeat_percent`` of them in repeated phrases.
    The documents that pass are the population. The estimate of a group rests on its most typical ``support``
    share, and a document goes if a normal population would lie further out with a chance under ``tail``.

    A few documents say little about their kind, so every group's estimate is mixed with its language's, and that
    with the corpus's. Its own share grows smoothly with its size: a half at ``even_size`` documents, 6% at half
    as many and 94% at twice as many.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.75
    tail: float = 1e-6
    even_size: int = 20

    def __post_init__(self):
        if (
            self.min_words < 1
            or not 0.5 <= self.support < 1
            or not 1e-12 <= self.tail < 1
        ):
            raise ValueError(
                "the rules need a word, a support from 0.5 to under 1 and a tail from 1e-12 to under 1"
            )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per row of ``docs``, which needs ``lang`` and ``source``: its counts and whether it is ``kept``.

    The columns are ``doc_id``, five counts of ``text_statistics``, ``base_failed`` (a fixed rule rejects it),
    ``kept`` and ``distance``. The distance is null for a document that fails a fixed rule.

    A null text is empty, and a text of any length is measured whole. A null language or source is a group
    of its own, and a null id is passed through. Repeated rows each count and get the same verdict; ties at
    the edge of the support are all in it. No rows give no rows, and other columns are ignored.
    """
    return _apply_quality_rules(docs, rules).drop("row_key")


def drop_outliers(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps, with all their columns."""
    return join_decisions(
        docs,
        _apply_quality_rules(docs, rules).filter("NOT kept"),
        _ROW_KEY,
        "left_anti",
    ).select("doc.*")


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    carried = {"doc_id": "bigint(doc_id)", "row_key": _ROW_KEY, "scopes": _SCOPES}
    failed = f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    measured = store(compute_text_statistics(docs, carried), "text-statistics").select(
        "*",
        *aliased_columns(
            base_failed=failed,
            x=f"IF({failed}, NULL, array({', '.join(map(on_grid, STATISTICS))}))",
        ),
    )
    points = store(measured.filter("NOT base_failed").select("scopes", "x"), "points")
    estimates = _compute_group_estimates(points, rules)
    limit = chi_square_quantile(1 - rules.tail, len(STATISTICS))
    placed = measured.withColumn("scope", F.col("scopes")[0])
    return with_mahalanobis_distance(
        placed, estimates, len(STATISTICS), "left"
    ).selectExpr(
        "doc_id",
        *_REPORTED,
        "base_failed",
        f"NOT base_failed AND distance2 <= {limit} AS kept",
        "sqrt(distance2) AS distance",
        "row_key",
    )


def _compute_group_estimates(points: DataFrame, rules: QualityRules) -> DataFrame:
    """For each group of language and source, its own estimate mixed with those of its wider scopes."""
    floors = list(STATISTICS.values())
    size = len(STATISTICS)
    scoped = points.selectExpr("explode(scopes) AS scope", "x")
    shares = scoped.groupBy("scope").agg(
        *aliased_columns(share=f"1 / (1 + pow({rules.even_size:d} / count(*), 4))")
    )
    unmixed = fit_robust_covariance(scoped, floors, rules.support).join(shares, "scope")
    groups = (
        points.select("scopes")
        .distinct()
        .selectExpr("scopes[0] AS own", "posexplode(scopes) AS (width, scope)")
    )
    by_width = {
        name: f"first(struct(centre, covariance, share)) FILTER (WHERE width = {width})"
        for width, name in enumerate(("of_group", "of_language", "of_corpus"))
    }
    mixtures = (
        skew_join(groups, unmixed, ["scope"], spread_by=["own"])
        .groupBy(F.col("own").alias("scope"))
        .agg(*aliased_columns(by_width))
        .select(
            "*",
            *aliased_columns(
                wider=mixture_moments_sql(
                    "of_language", "of_corpus", "of_language.share", size
                )
            ),
        )
        .select(
            "scope",
            *aliased_columns(
                mixture=mixture_moments_sql("of_group", "wider", "of_group.share", size)
            ),
        )
    )
    return store(
        with_precision(mixtures.select("scope", "mixture.*"), size), "group-estimates"
    )
