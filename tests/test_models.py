"""Tests for the ML models: held-out metrics, data leakage and predictions for edge-case rows."""

import itertools
import math
import statistics
from decimal import Decimal
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, upper, when

from tablon.jobs import JOBS
from tablon.models.advertisers import (
    OFFER_COUNT_COLUMNS,
    advertiser_segments,
    add_segment,
)
from tablon.models.pricing import PriceModel, train_and_evaluate
from tablon.models.reviews import (
    review_topics,
    score_sentiment,
    compute_topic_distributions,
)
from tablon.models.topics import fit_topics
from tablon.models.valuations import (
    advertiser_value_profiles,
    build_property_examples,
    compute_value_breakdowns,
    estimate_portfolio_values,
    build_vehicle_examples,
)
from tablon.sinks.versioned import read_published
from tablon.sources.tables import read_table
from tests.support.brute_force import group_by, read_latest_observations
from tests.support.expected import expected_rows
from tests.support.rows import (
    after_start,
    assert_same_rows,
    read_input_rows,
    rows_of,
    create_df,
    collect_sorted_tuples,
)

CLASSIFIERS = {
    "professional_advertiser_model": "p_professional",
    "review_sentiment_model": "p_positive",
}


def expected_valuation_ids(job: str, data_dir: str) -> list:
    if job == "nightly_rate_model":
        return [
            row["id"]
            for row in expected_rows("pseudonymous_listings", data_dir)
            if row["rate_type"] == "nightly"
        ]
    if job == "vehicle_valuation_model":
        return [
            row["advert_id"]
            for row in read_latest_observations(data_dir, "used_adverts")
            if row["vertical"] == "vehicle"
        ]
    adverts = read_latest_observations(data_dir, "property_adverts")
    return [
        row["advert_id"]
        for row in adverts
        if row["operation"] in ("BUY", "RENT") and (row["area_m2"] or 0) > 0
    ]


def expected_classification_ids(job: str, data_dir: str) -> set:
    if job == "review_sentiment_model":
        return {
            row["review_id"]
            for row in read_input_rows(data_dir, "reviews")
            if row["text"]
        }
    return {
        row["advertiser_id"]
        for row in read_latest_observations(data_dir, "property_adverts")
    } - {None}


@pytest.mark.parametrize(
    "job", ["property_valuation_model", "vehicle_valuation_model", "nightly_rate_model"]
)
class TestPriceModels:
    def test_held_out_error_is_well_below_baseline(
        self, spark, large_sample_dir, tmp_path, job
    ):
        priced_rows = [
            row
            for row in rows_of(JOBS[job](spark, large_sample_dir, str(tmp_path)))
            if row["price"]
        ]
        training_groups = group_by(
            (row for row in priced_rows if not row["held_out"]),
            lambda row: row.get("operation"),
        )
        medians = {
            operation: statistics.median(row["price"] for row in rows)
            for operation, rows in training_groups.items()
        }
        held_out_rows = [row for row in priced_rows if row["held_out"]]
        model_error = statistics.median(
            abs(row["residual"]) / row["price"] for row in held_out_rows
        )
        baseline_error = statistics.median(
            abs(medians[row.get("operation")] / row["price"] - 1)
            for row in held_out_rows
        )
        assert model_error <= 0.75 * baseline_error

        (metrics,) = collect_sorted_tuples(
            read_published(spark, str(tmp_path), "quality"),
            "model_error",
            "baseline_error",
        )
        assert metrics == pytest.approx((model_error, baseline_error), rel=0.05)

    def test_edge_case_rows_get_finite_positive_predictions(
        self, spark, awkward_dir, job
    ):
        result_df = JOBS[job](spark, awkward_dir)
        rows = collect_sorted_tuples(result_df, result_df.columns[0], "predicted")
        assert [row_id for row_id, _ in rows] == sorted(
            expected_valuation_ids(job, awkward_dir)
        )
        assert all(0 < predicted < math.inf for _, predicted in rows)


def test_saved_model_reproduces_predictions_regardless_of_held_out_prices(
    spark, sample_dir, tmp_path
):
    examples_df = build_vehicle_examples(read_table(spark, sample_dir, "used_adverts"))
    altered_df = examples_df.withColumn(
        "price", when(col("held_out"), 5.0).otherwise(col("price"))
    )
    predictions_df = train_and_evaluate(examples_df, f"{tmp_path}/true")
    train_and_evaluate(altered_df, f"{tmp_path}/altered")
    saved_model = PriceModel.load(
        spark, read_published(spark, f"{tmp_path}/altered", "quality").first()["model"]
    )
    assert_same_rows(
        rows_of(saved_model.predict(examples_df)),
        rows_of(predictions_df.drop("residual")),
    )


def test_breakdown_recovers_known_factors_and_their_product_matches_value(spark):
    adverts = []
    for advert_id, (area, in_city, has_pool) in enumerate(
        itertools.product(range(40, 140), [0, 1], [0, 1])
    ):
        price = Decimal(round(area * 2000 * 1.5**in_city * 1.2**has_pool))
        advert = {
            "advert_id": advert_id,
            "seen_at": after_start(),
            "operation": "BUY",
            "price": price,
            "area_m2": area,
        }
        adverts.append(
            advert
            | {
                "city": ["Pueblo", "Ciudad"][in_city],
                "features": ["Piscina"] * has_pool,
            }
        )
    rows = sorted(
        rows_of(
            compute_value_breakdowns(create_df(spark, "property_adverts", adverts))
        ),
        key=itemgetter("advert_id"),
    )

    assert len(rows) == len(adverts)
    assert rows[2]["city_factor"] / rows[0]["city_factor"] == pytest.approx(
        1.5, rel=0.02
    )
    assert rows[1]["feature_factors"] == [
        {"name": "piscina", "factor": pytest.approx(1.2, rel=0.02)}
    ]
    for row in rows:
        factors = [
            row["city_factor"],
            row["neighborhood_factor"],
            *map(itemgetter("factor"), row["feature_factors"]),
        ]
        assert row["base_value"] * math.prod(factors) == pytest.approx(row["value"])
        assert row["value"] == pytest.approx(row["price"], rel=0.03)


def test_rare_categories_are_priced_accurately_with_high_cardinality_tags(
    spark, tmp_path
):
    rng = Random(1)
    rare_offers = [
        ("GARAGE", [], 50_000),
        ("BUILDING", [], 800_000),
        ("FLAT", ["helipad"], 400_000),
    ]
    offers = [offer for offer in rare_offers for _ in range(15)] + [
        ("FLAT", [], 200_000)
    ] * 12_000
    adverts = [
        {
            "advert_id": advert_id,
            "seen_at": after_start(),
            "operation": "BUY",
            "area_m2": 80,
            "unit_type": unit_type,
        }
        | {
            "price": Decimal(price),
            "features": [*tags, *(f"tag{tag}" for tag in rng.sample(range(3000), 6))],
        }
        for advert_id, (unit_type, tags, price) in enumerate(offers)
    ]
    predictions_df = train_and_evaluate(
        build_property_examples(create_df(spark, "property_adverts", adverts)),
        str(tmp_path),
    )
    prices, predicted = zip(
        *collect_sorted_tuples(predictions_df.filter("held_out"), "price", "predicted")
    )
    assert predicted == pytest.approx(prices, rel=0.1)


def test_most_asking_prices_are_close_to_predicted_values(spark, large_sample_dir):
    profiles = rows_of(advertiser_value_profiles(spark, large_sample_dir))
    ratios = [
        row["asking_ratio"] for row in profiles if row["asking_ratio"] is not None
    ]
    assert sum(0.75 <= ratio <= 1.33 for ratio in ratios) >= len(ratios) / 2 > 0
    for count_column, value_column in [
        ("sale_adverts", "sale_value"),
        ("rent_adverts", "rented_value"),
    ]:
        assert all(
            (row[count_column] > 0) == (row[value_column] > 0) for row in profiles
        )


def test_rent_prices_do_not_affect_sale_values(spark, awkward_dir, tmp_path):
    observations_df = read_table(spark, awkward_dir, "property_adverts")
    altered_df = observations_df.withColumn(
        "price", when(col("operation") != "RENT", col("price"))
    )
    assert_same_rows(
        *(
            rows_of(estimate_portfolio_values(df, str(tmp_path)))
            for df in (observations_df, altered_df)
        )
    )


@pytest.mark.parametrize("job", CLASSIFIERS)
class TestClassifiers:
    def test_held_out_auc_meets_threshold(self, spark, large_sample_dir, tmp_path, job):
        held_out_df = JOBS[job](spark, large_sample_dir, str(tmp_path)).filter(
            "held_out"
        )
        scores_by_label = group_by(
            collect_sorted_tuples(held_out_df, "label", CLASSIFIERS[job]), itemgetter(0)
        )
        positives, negatives = (
            np.array([score for _, score in scores_by_label[label]])
            for label in (True, False)
        )
        auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
        assert auc >= 0.8
        metrics = read_published(spark, str(tmp_path), "quality").first()
        assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.01)

    def test_edge_case_rows_get_valid_probabilities(self, spark, awkward_dir, job):
        result_df = JOBS[job](spark, awkward_dir)
        rows = collect_sorted_tuples(
            result_df, result_df.columns[0], "held_out", CLASSIFIERS[job]
        )
        assert [row[:2] for row in rows] == [
            (row_id, row_id % 5 == 0)
            for row_id in sorted(expected_classification_ids(job, awkward_dir))
        ]
        assert all(0 <= row[2] <= 1 for row in rows)


def test_sentiment_ignores_held_out_scores_and_text_case(spark, awkward_dir, tmp_path):
    reviews_df = read_table(spark, awkward_dir, "reviews")
    altered_score = when(col("review_id") % 5 == 0, 1).otherwise(col("score"))
    altered_df = reviews_df.withColumns({"score": altered_score, "text": upper("text")})
    prediction_dfs = (
        score_sentiment(df, str(tmp_path)).select("review_id", "p_positive")
        for df in (reviews_df, altered_df)
    )
    assert_same_rows(*map(rows_of, prediction_dfs))


def test_segments_are_compact_and_deterministic(spark, large_sample_dir, tmp_path):
    segmented_df = advertiser_segments(spark, large_sample_dir, str(tmp_path))
    rows = np.array(
        collect_sorted_tuples(segmented_df, "segment", *OFFER_COUNT_COLUMNS)
    )
    segments = rows[:, 0]
    features = np.log1p(rows[:, 1:])
    assert set(segments) <= set(range(6))
    inertia = sum(
        features[segments == segment].var(axis=0).sum() * (segments == segment).sum()
        for segment in set(segments)
    )
    assert inertia <= features.var(axis=0).sum() * len(features) / 2

    segment_sizes = collect_sorted_tuples(
        read_published(spark, str(tmp_path), "segment_centres"),
        "segment",
        "advertisers",
    )
    assert segment_sizes == list(zip(*np.unique(segments, return_counts=True)))
    assert collect_sorted_tuples(
        add_segment(segmented_df.drop("segment").repartition(3), 6)
    ) == collect_sorted_tuples(segmented_df)


def test_add_segment_handles_fewer_distinct_points_than_segments(spark):
    counts_df = spark.createDataFrame(
        [(1, 0, 0, 0), (1, 0, 0, 0), (0, 0, 9, 0)], OFFER_COUNT_COLUMNS
    )
    assert collect_sorted_tuples(
        add_segment(counts_df, 6).groupBy("segment").count(), "count"
    ) == [(1,), (2,)]


def test_topics_separate_unrelated_subjects(spark):
    texts_by_id = {
        1: "cama ducha toalla para almohada",
        2: "paella postre camarero para carta",
    }
    reviews = [
        {"review_id": i, "establishment_id": 1 + i % 2, "text": texts_by_id[1 + i % 2]}
        for i in range(200)
    ]
    dominant_topics_df = compute_topic_distributions(
        create_df(spark, "reviews", reviews), topics=2
    ).filter("share > 0.8")
    top_terms = {
        key: set(words.split(", ")[:4])
        for key, words in collect_sorted_tuples(
            dominant_topics_df, "establishment_id", "top_terms"
        )
    }
    assert top_terms == {
        key: set(text.split()) - {"para"} for key, text in texts_by_id.items()
    }


def test_single_review_with_unique_terms_is_included_in_training_and_output(spark):
    texts = ["cama ducha"] * 3000 + ["xilófono"]
    reviews = [
        {"review_id": i, "establishment_id": i // 3000, "text": text}
        for i, text in enumerate(texts)
    ]
    distributions_df = compute_topic_distributions(
        create_df(spark, "reviews", reviews), topics=2
    )
    assert collect_sorted_tuples(distributions_df, "establishment_id", "reviews") == [
        (0, 3000),
        (0, 3000),
        (1, 1),
        (1, 1),
    ]
    assert any(
        "xilófono" in words
        for (words,) in collect_sorted_tuples(distributions_df, "top_terms")
    )


def test_topic_shares_sum_to_one_per_establishment(spark, awkward_dir):
    totals = collect_sorted_tuples(
        review_topics(spark, awkward_dir).groupBy("establishment_id").sum("share")
    )
    assert totals
    assert all(total == pytest.approx(1) for _, total in totals)


def test_topics_are_independent_of_partitioning(spark, sample_dir, request):
    reviews_df = read_table(spark, sample_dir, "reviews")
    single_task_rows = rows_of(compute_topic_distributions(reviews_df, topics=3))
    request.getfixturevalue("as_if_huge")
    assert_same_rows(
        rows_of(compute_topic_distributions(reviews_df.repartition(5), topics=3)),
        single_task_rows,
    )


def test_training_pass_assigns_all_tokens_in_short_and_long_documents(spark):
    documents = [([3, 70],)] * 9000 + [([70, 500] * 20_000,), ([9],)]
    model = fit_topics(
        spark.createDataFrame(documents, "words array<int>"),
        topics=3,
        passes=1,
        concentration=1.01,
    )
    assert model.vocabulary.tolist() == [3, 9, 70, 500]
    assert model.counts.sum(axis=0) == pytest.approx([9000, 1, 29_000, 20_000])
