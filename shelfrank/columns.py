"""Canonical column names used by all operators, and mappings to and from source column names."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

USER = "user_id"
ITEM = "item_id"
PAIR = [USER, ITEM]
OPPOSITE_SIDE = {USER: ITEM, ITEM: USER}

WEIGHT = "weight"
IS_TEST = "is_test"
FOLD = "fold"

FEATURES = "features"
BIAS = "bias"
PREDICTION = "prediction"

RANK = "rank"
SCORE = "score"


@dataclass(frozen=True)
class ColumnMapping:
    """A source's column names for the user id, item id and interaction weight."""

    user: str
    item: str
    weight: str = WEIGHT

    def adopt(self, df: DataFrame) -> DataFrame:
        """Rename the source columns to their canonical names."""
        return df.withColumnsRenamed(
            {self.user: USER, self.item: ITEM, self.weight: WEIGHT}
        )

    def restore_ids(self, df: DataFrame) -> DataFrame:
        """Rename only the id columns back to their source names, for results with a derived weight."""
        return df.withColumnsRenamed({USER: self.user, ITEM: self.item})

    def restore(self, df: DataFrame) -> DataFrame:
        """Rename the user, item and weight columns back to their source names."""
        return self.restore_ids(df).withColumnRenamed(WEIGHT, self.weight)
