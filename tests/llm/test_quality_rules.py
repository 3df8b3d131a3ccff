"""Test text statistics against a brute-force reference, and robust estimates against known distributions."""

import random
from itertools import combinations

import numpy as np
import pytest

from chainage.llm import robust_covariance
from chainage.llm.quality_rules import QualityRules, drop_outliers, evaluate_quality
from chainage.llm.robust_covariance import (
    chi_square_quantile,
    fit_min_covariance_determinant,
    on_grid,
    fit_robust_covariance,
    with_mahalanobis_distance,
)
from chainage.llm.text_statistics import compute_text_statistics
from tests.helpers import collect_tuples
from tests.llm import brute_force
from tests.llm.helpers import prose, with_conflicting_columns

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_counts_and_fixed_rules(documents):
    rng = random.Random(0)
    fragments = [*"abé#<😀\xa0\x1c \n\n\t\r", " a b c ", "a b\n"]
    texts = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(40)))
        for doc_id in range(10, 300)
    }
    half_repeated = f"{prose(3, 15)} {prose(4, 30)} {prose(3, 15)}"
    texts |= {
        0: None,
        1: "",
        2: prose(1, 49),
        3: prose(2, 50),
        4: half_repeated,
        5: half_repeated.replace(prose(4, 30), prose(4, 29)),
    }
    texts |= {6: prose(6, 200_000), 7: "la " * 200_000}
    result_df = evaluate_quality(documents(texts))
    assert collect_tuples(result_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *brute_force.compute_text_stats(texts[doc_id]))
        for doc_id in sorted(texts)
    ]
    assert collect_tuples(result_df.filter("doc_id < 10 AND kept"), "doc_id") == [
        (3,),
        (4,),
        (6,),
    ]
    assert result_df.filter(
        "kept = base_failed OR base_failed != isnull(distance)"
    ).isEmpty()


def test_counts_capitals_and_nonletters_in_any_script(documents):
    texts = {1: "Éa Жж\t漢字 e\u0301 ǅʰ", 2: "A1, #\xa0😀\n", 3: None}
    stats_df = compute_text_statistics(documents(texts), {"doc_id": "doc_id"})
    assert collect_tuples(stats_df, "doc_id", "n_capitals", "n_nonletters") == [
        (1, 2, 0),
        (2, 1, 5),
        (3, 0, 0),
    ]


def test_chi_square_quantiles():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.975, 6))
    ]
    assert quantiles == pytest.approx([3.841459, 1.386294, 14.449375])


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_estimate_is_robust_to_20_percent_outliers(
    tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(robust_covariance, "MAX_BROADCAST_ESTIMATES", broadcast_limit)
    rng = np.random.default_rng(0)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    inliers = rng.multivariate_normal([0, 0, 0], covariance, 4000)
    contaminated = np.vstack([inliers, rng.normal([2, -2, 0], 0.2, (1000, 3))])
    rows = [
        (scope, point)
        for scope, points in enumerate([contaminated, inliers + 50, inliers[:9]])
        for point in points.tolist()
    ]
    points_df = tables.other("scope long, x array<double>", rows).selectExpr(
        "scope", f"transform(x, v -> {on_grid('v')}) AS x"
    )
    estimates_df = fit_robust_covariance(points_df, [0.01] * 3, support=0.75)

    (_, centre, precision), (_, shifted_centre, _), _ = collect_tuples(
        estimates_df, "scope", "centre", "precision"
    )
    np.testing.assert_allclose([centre, shifted_centre], [[0] * 3, [50] * 3], atol=0.1)
    np.testing.assert_allclose(
        np.linalg.inv(np.reshape(precision, (3, 3))), covariance, atol=0.25
    )
    x, distances = map(
        np.array,
        zip(
            *collect_tuples(
                with_mahalanobis_distance(points_df, estimates_df, 3).filter(
                    "scope = 0"
                ),
                "x",
                "distance2",
            )
        ),
    )
    np.testing.assert_allclose(
        distances,
        np.einsum("ni,ij,nj->n", x - centre, np.reshape(precision, (3, 3)), x - centre),
    )
    assert (distances > chi_square_quantile(1 - 1e-6, 3)).sum() == 1000


def test_min_covariance_determinant_matches_exhaustive_search(tables):
    rng = np.random.default_rng(1)
    std_floors = [0.05, 0.05]
    groups = np.rint(1024 * rng.normal(size=(20, 12, 2)) @ [[1, 0.8], [0, 0.6]]) / 1024
    groups[:, :3] += rng.choice([-9, 7, 12], (20, 3, 1)) * [1, -1]
    points_df = tables.other(
        "scope long, x array<double>",
        [(n, x) for n, group in enumerate(groups.tolist()) for x in group],
    )
    estimates = collect_tuples(
        fit_min_covariance_determinant(points_df, std_floors, support=0.75),
        "scope",
        "log_det",
        "centre",
    )
    for group, (_, log_det, centre) in zip(groups, estimates, strict=True):
        min_log_det, mean = min(
            (
                np.linalg.slogdet(
                    np.cov(subset.T, bias=True) + np.diag(std_floors) ** 2
                )[1],
                list(subset.mean(axis=0)),
            )
            for subset in map(np.array, combinations(group, 9))
        )
        assert [log_det, *centre] == pytest.approx([min_log_det, *mean])


def test_group_weight_increases_smoothly_with_group_size(tables):
    # Each synthetic source is all uppercase, except for one document that resembles the rest of the corpus.
    sizes = (5, 10, 20, 21, 49, 50, 100)
    rows = [(None, prose(seed, 80), "en", "web") for seed in range(1200)]
    rows += [
        (None, prose(0, 80).upper(), "en", str(size))
        for size in sizes
        for _ in range(size - 1)
    ]
    rows += [(size, prose(0, 80), "en", str(size)) for size in sizes]
    result_df = evaluate_quality(
        tables.other("doc_id long, text string, lang string, source string", rows)
    )
    distances = dict(
        collect_tuples(result_df.filter("doc_id IS NOT NULL"), "doc_id", "distance")
    )
    assert (
        list(distances.values())[1:] == sorted(distances.values())[1:]
        and distances[5] < 2 < 10 < distances[100]
    )
    assert distances[21] / distances[20] < 1.15 and distances[50] / distances[49] < 1.05


def test_large_group_uses_own_estimate_and_small_group_falls_back_to_language(tables):
    # One source is all uppercase. The uppercase and symbol-heavy texts are synthetic.
    rows = [(n, prose(n, 80), "en", None) for n in range(300)]
    rows += [(n, prose(n, 80).upper(), "en", "telegrams") for n in range(300, 360)]
    rows += [
        (400, prose(1, 80), "en", "tiny"),
        (401, prose(2, 80), None, None),
        (None, prose(3, 80), "en", None),
        rows[0],
    ]
    outliers = [
        (500, prose(4, 80).upper(), "en", None),
        (501, prose(5, 80), "en", "telegrams"),
        (502, prose(6, 80).upper(), "en", "tiny"),
        (None, prose(7, 80).replace(" ", " | "), None, None),
        (1, None, "en", None),
    ]
    schema = "doc_id long, text string, lang string, source string"
    filtered_df = drop_outliers(
        with_conflicting_columns(tables.other(schema, rows + outliers))
    )
    expected_df = with_conflicting_columns(tables.other(schema, rows))
    assert filtered_df.dtypes == expected_df.dtypes and collect_tuples(
        filtered_df
    ) == collect_tuples(expected_df)


def test_identical_documents_are_all_kept(documents):
    result_df = evaluate_quality(documents(dict.fromkeys(range(60), prose(1, 60))))
    assert set(collect_tuples(result_df, "kept", "distance")) == {(True, 0)}


def test_empty_input(documents):
    assert drop_outliers(documents({})).isEmpty()


def test_rejects_support_below_half():
    with pytest.raises(ValueError, match="support"):
        QualityRules(support=0.3)
