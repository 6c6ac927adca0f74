import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from bunkflow.defaults import TRAINING_CUTOFF
from bunkflow.operators.parallel import run_in_parallel
from bunkflow.plans.models.conversion import predict_reservation_conversion
from bunkflow.plans.models.forecast import forecast_checkins
from bunkflow.plans.models.offers import recommend_services
from bunkflow.plans.models.segments import FEATURE_NAMES, segment_clients
from bunkflow.sources.store import Store
from bunkflow.sources.tables import open_tables
from tests.building import TODAY, day, make_minimal_tables
from tests.comparing import assert_matches_sql, to_records, run_sql, to_tuples

FORECAST_CUTOFF = date(2025, 5, 18)

LATER_RESERVATIONS = f"""
SELECT DISTINCT b.*, EXISTS (
    FROM accommodation a WHERE a.client_id = b.client_id AND a.start_date BETWEEN b.start_date AND b.end_date
) AS converted
FROM reservation b WHERE start_date <= end_date AND start_date >= DATE '{TRAINING_CUTOFF}'
"""

ARRIVALS = """
SELECT hostel_id, start_date FROM accommodation JOIN rooms r ON r.id = room_id JOIN hostel h ON h.id = hostel_id
WHERE start_date IS NOT NULL
"""

CLIENT_FEATURES = """
SELECT client_id, count(*) AS stay_count, avg(end_date - start_date) AS mean_nights,
       avg((SELECT count(*) FROM service_accommodation l WHERE l.accommodation_id = a.accommodation_id)) AS mean_lines
FROM accommodation a JOIN client_registration_card c ON c.id = client_id WHERE end_date > start_date GROUP BY client_id
"""

PURCHASES = """
SELECT client_id, service_id, v.hostel_id, accommodation_id, start_date
FROM service_accommodation JOIN accommodation USING (accommodation_id)
JOIN service v ON v.id = service_id JOIN client_registration_card c ON c.id = client_id WHERE start_date IS NOT NULL
"""


def test_conversion_model_meets_auc_and_calibration_thresholds_on_holdout(
    spark, on_each_source, sample
):
    def check(source):
        store = Store(spark)
        result_df = predict_reservation_conversion(spark, source, store.folder)
        assert_matches_sql(result_df.drop("probability"), source, LATER_RESERVATIONS)
        predictions = to_records(result_df)
        assert all(0 <= row["probability"] <= 1 for row in predictions)
        if source == sample:
            completed = [row for row in predictions if row["end_date"] < TODAY]
            probs, labels = (
                np.array([row[column] for row in completed])
                for column in ("probability", "converted")
            )
            auc = (np.sign(probs[labels, None] - probs[~labels]).mean() + 1) / 2
            assert auc >= 0.67 and abs(probs.mean() - labels.mean()) <= 0.1
            (model,) = to_records(store.table("conversion_model").read())
            assert model["client_record"] > 0
            (metrics,) = to_tuples(store.table("conversion_quality").read())
            assert metrics == pytest.approx(
                (len(completed), labels.mean(), probs.mean(), auc), abs=0.002
            )

    on_each_source(check)


def test_conversion_falls_back_to_smoothed_rate_without_negative_examples(
    spark, make_source
):
    bookings = [(1, 1, day(-500), day(-499)), (1, 1, day(0), day(1))]
    source = make_source(
        reservation=bookings, accommodation=[(1, 1, None, day(-500), None)]
    )
    assert to_tuples(predict_reservation_conversion(spark, source)) == [
        (*bookings[1], False, 2 / 3)
    ]


def test_forecast_covers_known_hostels_and_beats_recent_mean_baseline(
    spark, on_each_source, sample
):
    def check(source):
        store = Store(spark)
        arrivals = Counter(to_tuples(run_sql(source, ARRIVALS)))
        rows = to_tuples(forecast_checkins(spark, source, store.folder))
        horizon = [FORECAST_CUTOFF + timedelta(days=n) for n in range(28)]
        known_hostels = {
            hostel
            for hostel, arrival_date in arrivals
            if arrival_date < FORECAST_CUTOFF
        }
        assert sorted(row[:3] for row in rows) == sorted(
            (h, d, arrivals[h, d]) for h in known_hostels for d in horizon
        )
        assert all(0 <= forecast < math.inf for *_, forecast in rows)
        if source == sample:
            recent_mean = {
                h: np.mean([arrivals[h, d - timedelta(days=28)] for d in horizon])
                for h in known_hostels
            }
            mse = np.mean([(forecast - actual) ** 2 for _, _, actual, forecast in rows])
            baseline_mse = np.mean(
                [(recent_mean[hostel] - actual) ** 2 for hostel, _, actual, _ in rows]
            )
            assert mse < baseline_mse
            assert to_tuples(store.table("forecast_quality").read())[0][
                1:
            ] == pytest.approx((mse, baseline_mse))

    on_each_source(check)


@pytest.mark.parametrize("days_ago", [[1], [3, 3, 10], [9000], [1, 700]])
def test_forecast_is_bounded_for_sparse_history(spark, make_source, days_ago):
    stays = [
        (n, 1, 1, FORECAST_CUTOFF - timedelta(days=offset), None)
        for n, offset in enumerate(days_ago)
    ]
    rows = to_tuples(
        forecast_checkins(
            spark, make_source(**make_minimal_tables(accommodation=stays))
        )
    )
    assert len(rows) == 28 and all(0 <= forecast <= 3 for *_, forecast in rows)


def test_forecast_is_robust_to_early_outlier_stay(spark, make_source):
    def run_forecast(outlier_days_ago):
        days_ago = [outlier_days_ago, *list(range(1, 61)) * 5]
        stays = [
            (n, 1, 1, FORECAST_CUTOFF - timedelta(days=offset), None)
            for n, offset in enumerate(days_ago)
        ]
        forecast_df = forecast_checkins(
            spark, make_source(**make_minimal_tables(accommodation=stays))
        )
        return [forecast for *_, forecast in sorted(to_tuples(forecast_df))]

    baseline = run_forecast(500)
    shifted = run_forecast(499)
    assert baseline == pytest.approx(shifted, rel=0.01) and baseline == pytest.approx(
        [5] * 28, rel=0.05
    )


def test_segmentation_finds_compact_clusters_and_stores_scaling_and_centroids(
    spark, on_each_source, sample, empty
):
    def check(source):
        store = Store(spark)
        result_df = segment_clients(spark, source, store.folder)
        assert_matches_sql(result_df.drop("segment"), source, CLIENT_FEATURES)
        if source == empty:
            return
        values = np.array(to_tuples(result_df.drop("client_id")))
        log_features = np.log(values[:, :3] + [0, 0, 1])
        labels = values[:, 3].astype(int)
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        assert set(labels) == set(range(5))
        centroids = np.array(
            [scaled_features[labels == label].mean(axis=0) for label in range(5)]
        )
        distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
        assert (distances.argmin(axis=1) == labels).mean() >= 0.95
        if source == sample:
            assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.45 * (
                scaled_features**2
            ).sum()
        stored_centroids_df = (
            store.table("segment_centres")
            .read()
            .orderBy("segment")
            .select(*FEATURE_NAMES)
        )
        assert np.allclose(to_tuples(stored_centroids_df), centroids)
        assert np.allclose(
            to_tuples(store.table("segment_scaling").read()),
            [*log_features.mean(axis=0), *log_features.std(axis=0)],
        )

    on_each_source(check)


def test_clients_with_identical_features_share_one_segment(spark, make_source):
    source = make_source(
        client_registration_card=[(n, None, None, None, None) for n in range(7)],
        accommodation=[(n, n, None, day(0), day(3)) for n in range(7)],
    )
    assert set(to_tuples(segment_clients(spark, source).drop("client_id"))) == {
        (1, 3.0, 0.0, 0)
    }


def brute_force_service_scores(
    training_rows: list[tuple],
) -> dict[int, dict[int, float]]:
    """Compute reference scores for each client's unpurchased services directly from the model formula."""
    purchased = defaultdict(set)
    visits = defaultdict(Counter)
    hostel_by_service = {row[1]: row[2] for row in training_rows}
    for client, service, *_ in training_rows:
        purchased[client].add(service)
    for client, hostel, _ in {(row[0], row[2], row[3]) for row in training_rows}:
        visits[client][hostel] += 1
    buyer_counts = Counter(
        service for services in purchased.values() for service in services
    )
    hostel_buyer_counts = Counter(
        hostel_by_service[service] for service in buyer_counts.elements()
    )
    repeat_client_visits = [counts for counts in visits.values() if counts.total() > 1]
    return_rates = [
        sum(math.comb(n, 2) for n in counts.values()) / math.comb(counts.total(), 2)
        for counts in repeat_client_visits
    ]
    prior_weight = (len(return_rates) + 2) / (sum(return_rates) + 1) - 1
    total_buyers = buyer_counts.total()

    def score(client, service):
        hostel = hostel_by_service[service]
        hostel_affinity = (
            0
            if hostel is None
            else visits[client][hostel] / hostel_buyer_counts[hostel]
        )
        return (
            buyer_counts[service]
            * (hostel_affinity + prior_weight / total_buyers)
            / (visits[client].total() + prior_weight)
        )

    return {
        client: {s: score(client, s) for s in buyer_counts.keys() - services}
        for client, services in purchased.items()
    }


def test_recommendations_match_brute_force_top_k_and_beat_popularity_baseline(
    spark, on_each_source, sample
):
    def check(source):
        store = Store(spark)
        purchases = to_tuples(run_sql(source, PURCHASES))
        recommended = defaultdict(dict)
        for client, rank, service, score in sorted(
            to_tuples(recommend_services(spark, source, store.folder))
        ):
            recommended[client][service] = score
            assert rank == len(recommended[client])
        training_rows = [row for row in purchases if row[-1] < TRAINING_CUTOFF]
        candidates = brute_force_service_scores(training_rows)
        assert recommended.keys() <= candidates.keys()
        for client, scores in candidates.items():
            assert list(recommended[client].values()) == pytest.approx(
                sorted(scores.values(), reverse=True)[:5]
            )
            assert recommended[client] == pytest.approx(
                {service: scores[service] for service in recommended[client]}
            )
        if source == sample:
            training_pairs = {row[:2] for row in training_rows}
            buyer_counts = Counter(service for _, service in training_pairs)
            holdout = defaultdict(set)
            for client, service in {
                row[:2] for row in purchases if row[0] in candidates
            } - training_pairs:
                holdout[client].add(service)
            popular = {
                client: sorted(candidates[client], key=lambda s: (-buyer_counts[s], s))[
                    :5
                ]
                for client in holdout
            }
            hit_rates = [
                np.mean([bool(holdout[c] & set(top_k[c])) for c in holdout])
                for top_k in (recommended, popular)
            ]
            assert hit_rates[0] > hit_rates[1]
            assert to_tuples(store.table("offer_quality").read())[0] == pytest.approx(
                (len(holdout), *hit_rates)
            )

    on_each_source(check)


@pytest.mark.parametrize(
    "job, cutoff, outcome",
    [
        (predict_reservation_conversion, TRAINING_CUTOFF, ["converted"]),
        (forecast_checkins, FORECAST_CUTOFF, ["actual"]),
        (recommend_services, TRAINING_CUTOFF, []),
    ],
)
def test_stays_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, sample, job, cutoff, outcome
):
    tables = open_tables(spark, sample)
    pre_cutoff_tables = tables.replacing(
        accommodation=tables.stays.filter(col("start_date") < cutoff)
    )

    def predict(source):
        return {
            row[:-1]: row[-1] for row in to_tuples(job(spark, source).drop(*outcome))
        }

    with_future, without_future = run_in_parallel(
        spark, lambda: predict(tables), lambda: predict(pre_cutoff_tables)
    )
    assert with_future == pytest.approx(without_future, rel=1e-9)
