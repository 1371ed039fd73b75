"""Dictionary encoding of ids of any type to dense integers. Dictionaries are tables, so they scale with the data."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfrank.columns import ITEM, USER
from shelfrank.operators.lookup import skew_aware_join
from shelfrank.operators.ordering import with_position
from shelfrank.storage.scratch import materialize


class EncodedMatrix(NamedTuple):
    pairs: DataFrame
    users: DataFrame
    items: DataFrame


def build_dictionary(rows: DataFrame, column: str, code: str) -> DataFrame:
    """Return the distinct non-null values of ``column``, numbered from 0 in ascending order."""
    return with_position(rows.select(column).dropna().distinct(), [column], code)


def translate(rows: DataFrame, dictionary: DataFrame, column: str) -> DataFrame:
    """Encode or decode ``column`` by left joining the dictionary; the added column is null for unmatched rows."""
    return skew_aware_join(rows, dictionary, [column])


def encode_matrix(
    pairs: DataFrame, user_code_col: str = "user_code", item_code_col: str = "item_code"
) -> EncodedMatrix:
    """Return the pairs with dense user and item codes, along with both dictionaries."""
    pairs = materialize(pairs)
    users = build_dictionary(pairs, USER, user_code_col)
    items = build_dictionary(pairs, ITEM, item_code_col)
    return EncodedMatrix(
        translate(translate(pairs, items, ITEM), users, USER), users, items
    )
