"""Tests for model accuracy on held-out data, leakage of future data and save/load consistency."""

from __future__ import annotations

import json
from datetime import date, timedelta

import numpy as np
import pytest

from reachmart.models import channel_views, queries, video_segments
from reachmart.models.open_rate import OpenRateModel
from reachmart.models.regression import load_model
from reachmart.plans.video import daily
from reachmart.sources.raw import RawTables
from tests.compare import rows
from tests.landed import at, make_df

CAMPAIGN_SCHEMA = "user_id bigint, audience_id bigint, campaign_type string, subject_line string, send_time timestamp"


@pytest.mark.parametrize(
    "query, columns, scale, share",
    [
        (
            queries.channel_views_forecast,
            ("actual_views", "baseline_views", "predicted_views"),
            np.log1p,
            0.98,
        ),
        (
            queries.video_launch_forecast,
            ("later_views", "views_7d", "predicted_later_views"),
            np.log1p,
            0.85,
        ),
        (
            queries.campaign_open_rate_model,
            ("actual_open_rate", "baseline_open_rate", "predicted_open_rate"),
            np.array,
            0.85,
        ),
    ],
)
def test_forecasts_beat_baseline_and_save_error_metrics(
    spark, small_folder, tmp_path, query, columns, scale, share
):
    scored = query(spark, small_folder, model_folder=str(tmp_path)).toArrow()
    actual, baseline, predicted = (scale(scored[name].to_numpy()) for name in columns)
    errors = {
        "rows": len(actual),
        "model": abs(predicted - actual).mean(),
        "baseline": abs(baseline - actual).mean(),
    }
    assert errors["model"] <= share * errors["baseline"]
    assert json.loads(
        "".join(file.read_text() for file in tmp_path.glob("errors/*.json"))
    ) == pytest.approx(errors)
    assert load_model(str(tmp_path)).stages


def test_channel_forecast_learns_weekly_seasonality_without_leakage(spark, tmp_path):
    forecast_start = date(2025, 4, 1)

    def fit_and_predict(model_name: str, future_views: int) -> list[tuple]:
        days = [forecast_start + timedelta(n) for n in range(-150, 14)]
        records = [
            (
                str(base_views),
                day,
                (
                    future_views
                    if day >= forecast_start
                    else base_views * (3 if day.weekday() > 4 else 1)
                ),
            )
            for base_views in range(50, 70)
            for day in days
        ]
        channel_days_df = make_df(
            spark, "channel_id string, date date, channel_views bigint", records
        )
        examples_df = channel_views.examples(channel_days_df, forecast_start)
        channel_views.fit(examples_df, str(tmp_path / model_name))
        forecast_df = channel_views.forecast(
            load_model(str(tmp_path / model_name)), examples_df
        )
        return rows(forecast_df, "channel_id", "date", "predicted_views")

    predictions = fit_and_predict("quiet", -1)
    assert predictions == fit_and_predict("busy", 10_000)
    for base_views, day, views in predictions:
        assert views == pytest.approx(
            int(base_views) * (3 if day.weekday() > 4 else 1), rel=0.05
        )


def test_channel_forecast_trains_on_full_history(spark, tmp_path):
    forecast_start = date(2025, 4, 1)

    def fit_coefficients(old_views: int) -> list[float]:
        ages = [*range(1, 60), *range(190, 400)]
        records = [
            (
                "ch",
                forecast_start - timedelta(age),
                old_views if age == 200 else 50 + age % 9,
            )
            for age in ages
        ]
        channel_days_df = make_df(
            spark, "channel_id string, date date, channel_views bigint", records
        )
        examples_df = channel_views.examples(channel_days_df, forecast_start)
        assert rows(examples_df, "date") == [
            (forecast_start + timedelta(offset),) for offset in range(-392, 14)
        ]
        return (
            channel_views.fit(examples_df, str(tmp_path / str(old_views)))
            .stages[-1]
            .coefficients.tolist()
        )

    assert fit_coefficients(50) != pytest.approx(fit_coefficients(5000))


@pytest.mark.parametrize("limit, converged", [(1, False), (300, True)])
def test_segmentation_reports_convergence(spark, tmp_path, caplog, limit, converged):
    schema = ", ".join(f"log_{name} double" for name in video_segments.MEASURES)
    video_segments.fit(
        make_df(spark, schema, np.random.default_rng(0).random((200, 4))),
        str(tmp_path),
        limit=limit,
    )
    assert spark.read.json(str(tmp_path / "convergence")).first().converged == converged
    assert ("had not come to rest" in caplog.text) != converged


def test_open_rate_model_handles_unseen_audiences_and_empty_training_data(
    spark, tmp_path
):
    send_time = at("2025-01-06T09:00Z")
    rates = [(1, 0.6), (1, 0.7), (2, 0.1), (2, 0.2)] * 9
    train_data = [
        (1, audience, "regular", "Hello", send_time, rate) for audience, rate in rates
    ]
    train_data = make_df(
        spark, f"{CAMPAIGN_SCHEMA}, rate double", train_data
    ).selectExpr("*", "cast(rate AS decimal(9,6)) AS open_rate")
    audience_keys = [(1, 1), (1, 2), (1, None), (9, 9)]
    test_data = make_df(
        spark,
        CAMPAIGN_SCHEMA,
        [(user, audience, None, None, send_time) for user, audience in audience_keys],
    )
    OpenRateModel.fit(train_data, str(tmp_path / "fitted"))
    scored_df = OpenRateModel.load(spark, str(tmp_path / "fitted")).predict(test_data)
    assert [row[-1] for row in rows(scored_df)] == pytest.approx(
        [0.65, 0.15, 0.4, 0.4], abs=0.03
    )
    untrained_scored_df = OpenRateModel.fit(
        train_data.limit(0), str(tmp_path / "untrained")
    ).predict(test_data)
    assert (
        rows(untrained_scored_df, "baseline_open_rate", "predicted_open_rate")
        == [(None, None)] * 4
    )


def test_segments_are_compact_and_saved_model_reproduces_assignments(
    spark, small_folder, tmp_path
):
    assignments = rows(
        queries.video_segments(spark, small_folder, str(tmp_path)),
        "video_id",
        "segment",
    )
    video_days_df = daily.read_catalogued_days(
        RawTables(spark, small_folder), ["core", "engagement"], "duration_seconds"
    )
    examples_df = video_segments.examples(video_days_df)
    assert (
        rows(
            video_segments.assign(load_model(str(tmp_path)), examples_df),
            "video_id",
            "segment",
        )
        == assignments
    )

    points = np.log1p(
        np.array(
            [
                row[1:]
                for row in rows(examples_df, "video_id", *video_segments.MEASURES)
            ],
            float,
        ).clip(0)
    )
    points, segments = (points - points.mean(0)) / points.std(0), np.array(
        [segment for _, segment in assignments]
    )
    assert set(segments) == set(range(5))
    distances = np.stack(
        [
            ((points - points[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ],
        1,
    )
    assert (distances.argmin(1) == segments).mean() >= 0.9
    assert distances[np.arange(len(points)), segments].sum() <= 0.4 * (points**2).sum()
