"""Forecast daily plays per artist."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions import measures
from tunemill.functions.dates import start_of_day, utc_day
from tunemill.sources.scratch import materialize

HALF_LIFE_DAYS = 14
ACTIVE_DAYS = 28


class PlayForecast:
    """Forecast plays as an artist's recent share times the total expected for that weekday.

    Most artists have too few plays to estimate their own weekly seasonality, so service-wide
    seasonality is used instead. Both factors use all days up to ``last_day``, weighted by
    exponential decay.
    """

    def __init__(self, plays: DataFrame, last_day: date, horizon: int = 14):
        self.last_day = last_day
        self.ahead = [last_day + timedelta(days=n + 1) for n in range(horizon)]
        horizon_end = start_of_day(self.ahead[-1] + timedelta(days=1))
        self._daily = materialize(
            plays.filter(F.col("listened_at") < horizon_end)
            .groupBy("artist_id", utc_day("listened_at").alias("day"))
            .agg(measures.plays())
        )

    def predict(self) -> DataFrame:
        """Return forecast and actual plays for each recently active artist and forecast date."""
        history = self._daily.filter(F.col("day") <= self.last_day)
        daily_totals = dict(history.groupBy("day").sum("plays").collect())
        age = F.datediff(F.lit(self.last_day), "day")
        daily_factors = [
            F.struct(F.lit(day).alias("day"), F.lit(factor).alias("factor"))
            for day, factor in self._factors(daily_totals).items()
        ]
        return (
            history.groupBy("artist_id")
            .agg(
                F.sum(F.col("plays") * F.pow(0.5, age / HALF_LIFE_DAYS)).alias(
                    "weighted"
                ),
                F.min(age).alias("idle_days"),
            )
            .filter(F.col("idle_days") < ACTIVE_DAYS)
            .select("*", F.inline(F.array(*daily_factors)))
            .join(self._daily, ["artist_id", "day"], "left")
            .selectExpr(
                "artist_id",
                "day AS forecast_date",
                "zeroifnull(plays) AS actual_plays",
                "weighted * factor AS forecast_plays",
            )
        )

    def quality(self, forecast: DataFrame) -> dict[str, float | None]:
        """Return the RMSE of the forecast and of a baseline that repeats the last observed week."""
        weeks_ahead = F.ceil(
            F.datediff("forecast_date", F.lit(self.last_day)) / 7
        ).cast("int")
        metrics = (
            forecast.withColumn("day", F.date_sub("forecast_date", weeks_ahead * 7))
            .join(self._daily, ["artist_id", "day"], "left")
            .selectExpr(
                "count(*) AS rows",
                "sqrt(avg(pow(actual_plays - forecast_plays, 2))) AS error",
                "sqrt(avg(pow(actual_plays - zeroifnull(plays), 2))) AS baseline_error",
            )
        )
        return metrics.first().asDict()

    def _factors(self, daily_totals: dict[date, int]) -> dict[date, float]:
        """Return the ratio of expected plays to weighted past plays for each forecast date."""
        num_days = (self.last_day - min(daily_totals, default=self.last_day)).days + 1
        weights = {
            self.last_day - timedelta(days=age): 0.5 ** (age / HALF_LIFE_DAYS)
            for age in range(num_days)
        }

        def sum_weighted_plays(days: list[date]) -> float:
            return sum(weights[day] * daily_totals.get(day, 0) for day in days)

        factors, all_days = {}, list(weights)
        for day in self.ahead:
            reference_days = [
                d for d in all_days if d.weekday() == day.weekday()
            ] or all_days
            expected = sum_weighted_plays(reference_days) / sum(
                weights[d] for d in reference_days
            )
            factors[day] = expected / (sum_weighted_plays(all_days) or 1)
        return factors
