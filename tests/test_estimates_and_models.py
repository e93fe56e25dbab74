"""Tests that compare estimates with exact results and evaluate models on held-out data."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from farebox import Exports
from farebox.operators import estimates, models, routing
from farebox.queries import analyses
from tests.crowded import generate_skewed_exports
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    read_exports,
    rows,
    write_exports,
)

FEBRUARY = date(2024, 2, 1)


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module", params=["sample", "crowded"])
def folder(request, sample, tmp_path_factory):
    if request.param == "sample":
        return sample
    return write_exports(
        tmp_path_factory.mktemp("crowded"), generate_skewed_exports(seed=9, requests=0)
    )


def test_approx_visitor_counts_are_within_tolerance(spark, folder):
    visits_sql = """
        SELECT end_station, unnest([strftime(start_time, '%Y-%m'), 'all']) AS period, traveler_id
        FROM journeys WHERE end_station IN (SELECT id FROM stations)
    """
    counts_sql = f"SELECT end_station, period, count(DISTINCT traveler_id) FROM ({visits_sql}) GROUP BY ALL"
    expected = {
        row[:2]: row[2] for row in connect_duckdb(folder).execute(counts_sql).fetchall()
    }
    actual = {
        row[:2]: row[2] for row in rows(analyses.approx_station_visitors(spark, folder))
    }
    assert actual.keys() == expected.keys()
    assert all(abs(actual[key] - n) <= 0.03 * n for key, n in expected.items())


def test_approx_duration_quantiles_are_within_rank_tolerance(spark, folder):
    durations_sql = """
        SELECT a.zone_id, b.zone_id, list(epoch(end_time - start_time))
        FROM (SELECT DISTINCT * FROM journeys)
        JOIN stations a ON a.id = start_station JOIN stations b ON b.id = end_station
        WHERE end_time > start_time AND end_time <= start_time + INTERVAL 24 HOUR GROUP BY ALL
    """
    expected = {
        row[:2]: np.array(row[2])
        for row in connect_duckdb(folder).execute(durations_sql).fetchall()
    }
    actual = rows(estimates.approx_duration_quantiles(Exports(spark, folder).tables()))
    assert {row[:3] for row in actual} == {
        (*zones, len(durations)) for zones, durations in expected.items()
    }
    for *zones, n, p50, p90, p99 in actual:
        durations = expected[tuple(zones)]
        for quantile, estimate in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert (durations < estimate).sum() <= (quantile + 0.002) * n + 1
            assert (durations <= estimate).sum() >= (quantile - 0.002) * n - 1


def test_travel_times_match_floyd_warshall(spark, folder):
    exports = read_exports(folder)
    index = {station["id"]: i for i, station in enumerate(exports["stations"])}
    location_keys = np.array([f"{s['name']}|{s['town']}|" for s in exports["stations"]])
    dist = np.where(location_keys[:, None] == location_keys, 5.0, np.inf)
    interval_by_mode = {
        m["code"]: m["avg_interval"] for m in exports["transport_types"]
    }
    stops = sorted(
        (
            stop["line_code"],
            stop["stop_position"],
            index[stop["station_id"]],
            stop["type_code"],
        )
        for stop in exports["line_stops"]
        if stop["station_id"] in index
        and interval_by_mode.get(stop["type_code"], 0) > 0
    )
    for (line, _, src, mode), (next_line, _, dst, _) in zip(stops, stops[1:]):
        if line == next_line:
            dist[src, dst] = dist[dst, src] = min(
                dist[src, dst], interval_by_mode[mode]
            )
    np.fill_diagonal(dist, 0)
    for via in range(len(dist)):
        np.minimum(dist, dist[:, [via]] + dist[[via], :], out=dist)

    journeys = pd.DataFrame(exports["journeys"]).groupby(
        ["start_station", "end_station"]
    )["id"]
    expected = [
        (start, int(end), n, int(minutes) if minutes < np.inf else None)
        for (start, end), n in journeys.nunique().items()
        if start in index and end in index
        for minutes in [dist[index[start], index[end]]]
    ]
    assert_same_rows(
        rows(routing.shortest_travel_times(Exports(spark, folder).tables())), expected
    )


def test_station_ranks_satisfy_page_rank_equation(spark, folder):
    ranks = analyses.station_flow_rank(spark, folder).toPandas().set_index("station_id")
    journeys = pd.DataFrame(read_exports(folder)["journeys"]).drop_duplicates("id")
    edges = journeys[journeys.start_station != journeys.end_station]
    flow = pd.crosstab(edges.start_station, edges.end_station)
    flow = flow.reindex(index=ranks.index, columns=ranks.index, fill_value=0).to_numpy(
        float
    )
    assert list(ranks.arrivals) == list(flow.sum(axis=0))
    flow[flow.sum(axis=1) == 0] = 1
    inflow = ranks.score.to_numpy() @ (flow / flow.sum(axis=1, keepdims=True))
    np.testing.assert_allclose(
        ranks.score, 0.15 / len(ranks) + 0.85 * inflow, rtol=1e-10
    )


def test_unpaid_bill_model_meets_auc_threshold(spark, sample):
    scored = analyses.predict_unpaid_bills(spark, sample).toPandas()
    assert scored.risk.between(0, 1).all()
    labeled = scored.dropna(subset="is_paid")
    unpaid, paid = (
        labeled.risk[labeled.is_paid == label].to_numpy() for label in (False, True)
    )
    roc_auc = (np.sign(unpaid[:, None] - paid).mean() + 1) / 2
    assert roc_auc >= 0.75


def test_forecast_outperforms_station_mean_baseline(spark, sample):
    forecast = analyses.forecast_station_arrivals(spark, sample).toPandas()
    means_sql = """
        SELECT end_station, count(DISTINCT id) / (DATE '2024-02-01' - DATE '2023-07-01')
        FROM journeys WHERE start_time < '2024-02-01' GROUP BY ALL
    """
    mean_by_station = dict(connect_duckdb(sample).execute(means_sql).fetchall())
    baseline = forecast.station_id.map(mean_by_station).fillna(0)
    assert (
        len(forecast) == 29 * forecast.station_id.nunique()
        and (forecast.forecast >= 0).all()
    )
    errors = [
        ((predicted - forecast.arrivals) ** 2).sum()
        for predicted in (forecast.forecast, baseline)
    ]
    assert errors[0] <= 0.8 * errors[1]


def test_exit_inference_meets_holdout_accuracy_threshold(spark, sample):
    predictions = analyses.infer_missing_exits(spark, sample).toPandas()
    station_ids = {station["id"] for station in read_exports(sample)["stations"]}
    assert (
        predictions.journey_id.is_unique
        and set(predictions.predicted_station) <= station_ids
    )
    held_out = predictions[predictions.end_station.isin(station_ids)]
    assert (held_out.end_station == held_out.predicted_station).mean() >= 0.6


def test_segmentation_assigns_nearest_centroid_with_low_inertia(spark, sample):
    profiles = analyses.segment_travelers(spark, sample).toPandas()
    features = profiles[list(models.RIDE_TIME_FEATURES)]
    centroids = features.groupby(profiles.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index[distances.argmin(axis=1)]) == list(profiles.segment)
    assert (
        distances.min(axis=1).sum()
        <= 0.2 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, tmp_path):
    exports = generate_skewed_exports(seed=10, requests=0)
    cutoff = datetime(2024, 2, 1)
    tampered = exports | {
        "bills": [
            (*b[:5], b[5] if b[3] < 2024 else not b[5], None) for b in exports["bills"]
        ],
        "journeys": [
            j if j[2] < cutoff else (*j[:3], None, j[4], 5) for j in exports["journeys"]
        ],
    }

    def collect_predictions(name, dataset):
        tables = Exports(spark, write_exports(tmp_path / name, dataset)).tables()
        forecast_df = models.forecast_station_arrivals(
            tables, FEBRUARY, date(2024, 2, 7)
        )
        return [
            sorted(
                rows(
                    models.predict_unpaid_bills(tables, date(2024, 1, 1)),
                    "bill_id",
                    "risk",
                )
            ),
            sorted(rows(forecast_df.drop("arrivals"))),
            sorted(
                rows(models.infer_missing_exits(tables, FEBRUARY).drop("end_station"))
            ),
        ]

    baseline = collect_predictions("honest", exports)
    assert all(baseline) and baseline == collect_predictions("tampered", tampered)


def test_models_handle_cold_start(village):
    journey = (1, 1, datetime(2024, 2, 2), None, 99, None)
    tables = village(
        journeys=[journey], bills=[(1, 1, 1, 2024, -5.0, None, None)]
    ).tables()
    assert rows(models.predict_unpaid_bills(tables, date(2024, 1, 1)), "risk") == [
        (0.5,)
    ]
    assert rows(models.infer_missing_exits(tables, FEBRUARY)) == [(1, None, 1)]
    forecast_df = models.forecast_station_arrivals(tables, FEBRUARY, FEBRUARY)
    assert set(rows(forecast_df, "forecast")) == {(0,)}
    assert rows(models.segment_travelers(tables)) == []
    assert rows(models.segment_travelers(tables, min_rides=1), "segment") == [(0,)]
