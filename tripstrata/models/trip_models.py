"""Trip-level models that predict fare, duration or tip probability.

Training scans the silver trips once and pre-aggregates similar trips into weighted buckets. The solver iterates
over the buckets, whose count levels off as the data grows, and every trip still contributes to the fit.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstrata.functions.amounts import nan_as_null
from tripstrata.functions.labels import PAYMENT_METHODS, VENDORS
from tripstrata.functions.times import (
    PLAUSIBLE_MINUTES,
    has_plausible_duration,
    month_of,
    pickup_month,
    trip_minutes,
)
from tripstrata.models.additive import AdditiveModel, fit_additive
from tripstrata.operators.materialize import materialize
from tripstrata.schemas import ROUTE_KEY


class TripModel(ABC):
    """Base class for models that predict one column of a silver trip."""

    prediction_name: str

    def usable(self, trips: DataFrame) -> DataFrame:
        """Filter to the trips that the model applies to."""
        return trips

    @abstractmethod
    def observed(self) -> list[Column]:
        """Return the observed columns to output alongside the prediction."""

    @abstractmethod
    def fit(self, trips: DataFrame) -> AdditiveModel:
        """Fit the model on usable trips."""

    @abstractmethod
    def predict(self, model: AdditiveModel, trips: DataFrame) -> DataFrame:
        """Add the prediction column to usable trips."""

    def backtest(self, trips: DataFrame) -> DataFrame:
        """Fit on all earlier months and score the latest. Returns no rows if there are no earlier months."""
        usable_df = self.usable(trips)
        pickup = F.col("pickup_datetime")
        first_month, latest_month = usable_df.agg(
            month_of(F.min(pickup)), month_of(F.max(pickup))
        ).first()
        if first_month == latest_month:
            scored_df = usable_df.limit(0).withColumn(
                self.prediction_name, F.lit(None).cast("double")
            )
        else:
            cutoff = F.lit(latest_month).cast("timestamp_ntz")
            scored_df = self.predict(
                self.fit(usable_df.filter(pickup < cutoff)),
                usable_df.filter(pickup >= cutoff),
            )
        return scored_df.select(
            pickup, *ROUTE_KEY, "trip_distance", *self.observed(), self.prediction_name
        )


class FareModel(TripModel):
    """Linear fare model: a base amount plus per-mile and per-minute rates, with interaction terms for each tariff.

    Tariffs change, so training weights decay with a one-month half-life. Trips with a missing or implausible
    duration use a separate per-mile rate in place of the duration term.
    """

    prediction_name = "predicted_fare"
    TARIFFS = (2, 3, 4, 5, 6)
    TERMS = ("base", "miles", "minutes", "untimed_miles")

    def observed(self) -> list[Column]:
        return [F.col("fare_amount")]

    def fit(self, trips: DataFrame) -> AdditiveModel:
        bucket_keys = [
            F.ceil(term).alias(f"{term}_step") for term in ("miles", "minutes")
        ]
        means = [F.avg(term).alias(term) for term in self.TERMS]
        buckets = materialize(
            self._with_terms(trips)
            .groupBy(pickup_month(), "tariff", *bucket_keys)
            .agg(
                *means, F.avg("fare_amount").alias("label"), F.count("*").alias("trips")
            ),
            newest=F.max("pickup_month"),
        )
        recency_weight = F.pow(
            0.5, F.months_between(F.lit(buckets["newest"]), "pickup_month")
        )
        features = self._features()
        train_df = buckets.rows.withColumns(
            {**features, "weight": F.col("trips") * recency_weight}
        )
        return fit_additive(train_df, {}, list(features))

    def predict(self, model: AdditiveModel, trips: DataFrame) -> DataFrame:
        fare = F.greatest(model.score(), F.lit(0.0)).alias(self.prediction_name)
        return (
            self._with_terms(trips)
            .withColumns(self._features())
            .select(*trips.columns, fare)
        )

    def _with_terms(self, trips: DataFrame) -> DataFrame:
        has_duration = F.col("minutes").between(*PLAUSIBLE_MINUTES)
        miles = F.col("trip_distance")
        rate_code = F.col("ratecode_id")
        return trips.withColumn("minutes", trip_minutes()).withColumns(
            {
                "tariff": F.when(rate_code.isin(*self.TARIFFS), rate_code),
                "base": F.lit(1.0),
                "miles": miles,
                "minutes": F.when(has_duration, F.col("minutes")).otherwise(0.0),
                "untimed_miles": F.when(has_duration, 0.0).otherwise(miles),
            }
        )

    def _features(self) -> dict[str, Column]:
        main_effects = {term: F.col(term) for term in self.TERMS if term != "base"}
        return main_effects | {
            f"{term}_{tariff}": F.when(
                F.col("tariff") == tariff, F.col(term)
            ).otherwise(0.0)
            for tariff in self.TARIFFS
            for term in self.TERMS
        }


class DurationModel(TripModel):
    """Regression of log duration on log distance, weekday or weekend hour, and pickup and dropoff zones."""

    prediction_name = "predicted_minutes"
    CATEGORIES = {"traffic_hour": 48, **dict.fromkeys(ROUTE_KEY)}

    def usable(self, trips: DataFrame) -> DataFrame:
        return trips.filter(has_plausible_duration())

    def observed(self) -> list[Column]:
        return [trip_minutes().alias("duration_minutes")]

    def fit(self, trips: DataFrame) -> AdditiveModel:
        buckets = (
            self._with_inputs(trips)
            .groupBy(*self.CATEGORIES)
            .agg(
                F.avg("log_miles").alias("log_miles"),
                F.avg(F.log(trip_minutes())).alias("label"),
                F.count("*").alias("weight"),
            )
        )
        return fit_additive(materialize(buckets).rows, self.CATEGORIES, ["log_miles"])

    def predict(self, model: AdditiveModel, trips: DataFrame) -> DataFrame:
        min_minutes, max_minutes = map(F.lit, PLAUSIBLE_MINUTES)
        minutes = F.least(F.greatest(F.exp(model.score()), min_minutes), max_minutes)
        return self._with_inputs(trips).select(
            *trips.columns, minutes.alias(self.prediction_name)
        )

    def _with_inputs(self, trips: DataFrame) -> DataFrame:
        return trips.withColumns(
            {
                "traffic_hour": F.col("pickup_hour")
                + F.when(F.col("pickup_day_of_week") >= 5, 24).otherwise(0),
                "log_miles": F.log("trip_distance"),
            }
        )


class TipModel(TripModel):
    """Logistic regression of whether a trip is tipped on vendor, hour, pickup zone and distance.

    Only card payments are used, because cash tips are not recorded.
    """

    prediction_name = "tip_probability"
    CATEGORIES = {
        "vendor": len(VENDORS) + 1,
        "pickup_hour": 24,
        "pickup_location_id": None,
        "distance_class": 8,
    }

    def usable(self, trips: DataFrame) -> DataFrame:
        return trips.filter(
            (F.col("payment_type") == PAYMENT_METHODS[1])
            & nan_as_null(F.col("tip_amount")).isNotNull()
        )

    def observed(self) -> list[Column]:
        return [F.col("fare_amount"), (F.col("tip_amount") > 0).alias("tipped")]

    def fit(self, trips: DataFrame) -> AdditiveModel:
        label = (F.col("tip_amount") > 0).cast("double").alias("label")
        buckets = (
            self._with_inputs(trips)
            .groupBy(*self.CATEGORIES, label)
            .agg(F.count("*").alias("weight"))
        )
        return fit_additive(
            materialize(buckets).rows, self.CATEGORIES, [], logistic=True
        )

    def predict(self, model: AdditiveModel, trips: DataFrame) -> DataFrame:
        probability = 1 / (1 + F.exp(-model.score()))
        return self._with_inputs(trips).select(
            *trips.columns, probability.alias(self.prediction_name)
        )

    def _with_inputs(self, trips: DataFrame) -> DataFrame:
        distance_bucket = F.floor(F.log2(F.col("trip_distance") + 1))
        return trips.withColumns(
            {
                "vendor": F.array_position(
                    F.lit(list(VENDORS.values())), F.col("vendor_name")
                ),
                "distance_class": F.least(
                    distance_bucket, F.lit(self.CATEGORIES["distance_class"] - 1)
                ),
            }
        )
