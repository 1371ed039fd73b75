"""The factor model returned by all trainers and used for scoring and evaluation."""

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, coalesce, col, concat, lit

from shelfrank.columns import BIAS, FEATURES, FOLD, ITEM, PREDICTION, USER
from shelfrank.functions.numbers import clip, zero_if_null
from shelfrank.functions.vectors import dot
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.matrix import transpose
from shelfrank.storage.folders import Folder

_METADATA_FILE = "model.json"
# Broadcast item vectors up to this size, since a shuffle join would move a user vector with every row.
_BROADCAST_BYTES = {USER: 0, ITEM: 64 * 2**20}


@dataclass(frozen=True, eq=False)
class FactorModel:
    """User and item factor tables, each with one ``features`` row per original id.

    A rating model also has a ``bias`` column in each table, a ``global_mean`` and a ``scale``.
    Cross-validation models share one instance: the tables have a ``fold`` column, the mean is an
    expression over that column, and each row is scored by the model for its fold.
    """

    users: DataFrame
    items: DataFrame
    factors: int
    global_mean: float | Column = 0.0
    scale: tuple[float, float] | None = None
    parameters: dict = field(default_factory=dict)

    @classmethod
    def from_mllib(cls, model: ALSModel) -> "FactorModel":
        """Convert a model trained with ``pyspark.ml.recommendation.ALS``."""
        users = model.userFactors.withColumnRenamed("id", USER)
        return cls(users, model.itemFactors.withColumnRenamed("id", ITEM), model.rank)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        folder = Folder(spark, path)
        metadata = folder.read_json(_METADATA_FILE)
        metadata["scale"] = metadata["scale"] and tuple(metadata["scale"])
        return cls(
            (folder / "users").read_table(), (folder / "items").read_table(), **metadata
        )

    @classmethod
    def load_or_train(
        cls, folder: Folder, train: Callable[[], "FactorModel"]
    ) -> "FactorModel":
        """Load the model from ``folder``, training and saving it first if it does not exist."""
        if not folder.exists():
            train().save(folder.path)
        return cls.load(folder.spark, folder.path)

    def save(self, path: str) -> None:
        """Write the model to a new folder, published only after all writes complete."""
        metadata_fields = ("factors", "global_mean", "scale", "parameters")
        with Folder(self.users.sparkSession, path).publishing() as staging:
            self.users.write.parquet((staging / "users").path)
            self.items.write.parquet((staging / "items").path)
            staging.write_json(
                _METADATA_FILE, {name: getattr(self, name) for name in metadata_fields}
            )

    def transposed(self) -> "FactorModel":
        """Return a copy of the model with users and items swapped."""
        return replace(self, users=transpose(self.items), items=transpose(self.users))

    def with_users(self, new_users: DataFrame) -> "FactorModel":
        """Return a copy with ``new_users`` cast to the existing user schema and appended."""
        columns = [
            col(f.name).cast(f.dataType.simpleString()) for f in self.users.schema
        ]
        return replace(self, users=self.users.union(new_users.select(*columns)))

    def covering(self, users: DataFrame, items: DataFrame) -> "FactorModel":
        """Reindex the model to the given distinct users and items. Unknown ids get zero features and bias."""

        def reindex(key: str, ids_df: DataFrame, factors_df: DataFrame) -> DataFrame:
            zeros = array_repeat(lit(0), self.factors).cast(
                factors_df.schema[FEATURES].dataType
            )
            fill_exprs = {FEATURES: coalesce(FEATURES, zeros), BIAS: zero_if_null(BIAS)}
            columns = [
                expr.alias(name)
                for name, expr in fill_exprs.items()
                if name in factors_df.columns
            ]
            return (
                ids_df.select(key).join(factors_df, key, "left").select(key, *columns)
            )

        return replace(
            self,
            users=reindex(USER, users, self.users),
            items=reindex(ITEM, items, self.items),
        )

    def ranking_vectors(self) -> tuple[DataFrame, DataFrame]:
        """Return user and item ``features`` whose dot product equals the unclipped prediction."""
        if BIAS not in self.users.columns:
            return self.users.select(USER, FEATURES), self.items.select(ITEM, FEATURES)
        one, bias = lit(1.0), col(BIAS).cast("double")
        user_vector = concat(FEATURES, array(one, bias + self.global_mean))
        item_vector = concat(FEATURES, array(bias, one))
        return (
            self.users.select(USER, user_vector.alias(FEATURES)),
            self.items.select(ITEM, item_vector.alias(FEATURES)),
        )

    def predict_known(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column, dropping rows with an unknown user or item."""
        prediction = self._clipped(self._unclipped())
        return self._with_terms(df, "inner").select(
            *df.columns, prediction.alias(PREDICTION)
        )

    def predict_all(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` to every row, treating terms that depend on an unknown id as zero.

        ``user_known`` and ``item_known`` flag which ids were found, and ``clipped`` flags predictions
        that were clipped to the rating scale.
        """
        raw = col(PREDICTION)
        predictions_df = self._with_terms(df, "left").select(
            *df.columns,
            self._unclipped().alias(PREDICTION),
            col("_user_features").isNotNull().alias("user_known"),
            col("_item_features").isNotNull().alias("item_known"),
        )
        clipped = self._clipped(raw)
        return predictions_df.withColumns(
            {"clipped": raw != clipped, PREDICTION: clipped}
        )

    def _with_terms(self, df: DataFrame, how: str) -> DataFrame:
        """Join biases and features, users first: the item table is usually small enough to avoid another shuffle."""
        joined_df = df
        fold_cols = [FOLD] if FOLD in self.users.columns else []
        for key, factors_df, prefix in (
            (USER, self.users, "_user"),
            (ITEM, self.items, "_item"),
        ):
            bias = col(BIAS).cast("double") if BIAS in factors_df.columns else lit(0.0)
            terms = bias.alias(f"{prefix}_bias"), col(FEATURES).alias(
                f"{prefix}_features"
            )
            join_keys = [*fold_cols, key]
            threshold = _BROADCAST_BYTES[key]
            joined_df = skew_aware_join(
                joined_df,
                factors_df.select(*join_keys, *terms),
                join_keys,
                how,
                sample_from=df,
                broadcast_bytes=threshold,
            )
        return joined_df

    def _unclipped(self) -> Column:
        interaction = dot("_user_features", "_item_features", self.factors)
        biases = zero_if_null("_user_bias") + zero_if_null("_item_bias")
        return lit(self.global_mean) + biases + zero_if_null(interaction)

    def _clipped(self, value: Column) -> Column:
        return value if self.scale is None else clip(value, *self.scale)
