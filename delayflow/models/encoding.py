"""Feature encoding shared by training, batch scoring and stream scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, lit

from delayflow.functions.delays import route_key
from delayflow.functions.values import is_finite, is_not_null
from delayflow.models.vocabulary import UnseenPolicy, Vocabulary, index_column
from delayflow.schemas import FEATURE_KEYS, HISTORY_MONDAY


@dataclass(frozen=True)
class FeatureSet:
    """A model's numeric and categorical input columns, in feature vector order."""

    numbers: Sequence[str]
    categories: Sequence[str]

    def __post_init__(self) -> None:
        if not self.categories or not FEATURE_KEYS.keys() >= set(self.columns):
            raise ValueError(
                f"Features are among {list(FEATURE_KEYS)} and include a category, unlike {self}"
            )

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def is_trainable(self) -> Column:
        """Return a predicate matching rows with all features present and a finite arrival delay."""
        return is_finite("arr_delay", *self.numbers) & is_not_null(*self.categories)


@dataclass(frozen=True)
class Encoder:
    """A feature set and its fitted vocabulary."""

    features: FeatureSet
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, df: DataFrame, features: FeatureSet) -> Encoder:
        """Fit the vocabulary on all rows, including those with missing values."""
        return cls(
            features,
            Vocabulary.fit(df.withColumn("route", route_key()), features.categories),
        )

    @property
    def number_inputs(self) -> list[str]:
        return [f"{column}_value" for column in self.features.numbers]

    @property
    def index_inputs(self) -> list[str]:
        return [index_column(column) for column in self.features.categories]

    def inputs(
        self,
        df: DataFrame,
        monday_index: int = HISTORY_MONDAY,
        unseen: UnseenPolicy = "keep",
    ) -> DataFrame:
        """Add ``route`` and one double column per feature.

        ``monday_index`` is the input's ``day_of_week`` value for Monday. Model inputs always use the weekday
        numbering of the historical data.
        """
        numeric_cols = {
            column: col(column).cast("double") for column in self.features.numbers
        }
        weekday_offset = HISTORY_MONDAY - monday_index
        if "day_of_week" in numeric_cols:
            numeric_cols["day_of_week"] += weekday_offset
        df = df.withColumns(
            {
                "route": route_key(),
                **dict(zip(self.number_inputs, numeric_cols.values())),
            }
        )
        if not weekday_offset or "day_of_week" not in self.features.categories:
            return self.vocabulary.encode(df, unseen)
        shifted_df = df.withColumn("day_of_week", col("day_of_week") + weekday_offset)
        return self.vocabulary.encode(shifted_df, unseen).withColumn(
            "day_of_week", col("day_of_week") - weekday_offset
        )

    def assembler(self) -> VectorAssembler:
        """Return the stage that assembles the inputs into ``features``. Missing numeric values become NaN."""
        input_cols = [*self.number_inputs, *self.index_inputs]
        return VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )

    def vectors(self, df: DataFrame, monday_index: int = HISTORY_MONDAY) -> DataFrame:
        """Add ``features`` as an array, plus counts of missing numeric values and unseen categories."""
        missing_flags = [isnull(name) | isnan(name) for name in self.number_inputs]
        unseen_flags = [
            col(index_column(column)) == size
            for column, size in self.vocabulary.sizes.items()
        ]
        return (
            self.assembler()
            .transform(self.inputs(df, monday_index))
            .select(
                *df.columns,
                vector_to_array(col("features")).alias("features"),
                _count_true(missing_flags).alias("missing_count"),
                _count_true(unseen_flags).alias("unseen_count"),
            )
        )


def _count_true(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))
