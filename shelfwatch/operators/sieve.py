"""Filter rows against a key set of any size, while shuffling almost none of them.

A join with too many keys to broadcast shuffles every row. Instead, each key that occurs in the rows is
hashed to one bit of a size-bounded bitmap, and only the bitmap is broadcast. If a bit holds only listed
keys (those in the key set) or only unlisted keys, its rows are filtered map-side. Where both kinds collide
on a bit, its rows are joined to the actual keys, so the result is exact however full the bitmap is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    expr,
    isnull,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

from shelfwatch.runtime import checkpoint_to_storage

# Number of 64-bit words. With three million keys, up to about 5% collide with a key of the other kind.
BITMAP_WORDS = 2**19


def join_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Join on all columns of `keys`, using null-safe equality."""
    join_conditions = [
        col(f"rows.{name}").eqNullSafe(col(f"keys.{name}")) for name in keys.columns
    ]
    return df.alias("rows").join(keys.alias("keys"), join_conditions, how)


class KeyFilter:
    """Find the rows of `df` that match a row of `keys` on all key columns, using null-safe equality.

    The methods accept `df` or any subset of it. Set `reused` when several actions use the filter, so the
    bitmap is computed once and checkpointed to shared storage.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: DataFrame,
        reused: bool = False,
        words: int = BITMAP_WORDS,
    ):
        self._keys, key_columns = keys, keys.columns
        self._place = pmod(xxhash64(*key_columns), lit(64 * words))
        observed_keys = (
            df.select(*key_columns, self._place.alias("_place"))
            .unionByName(keys, allowMissingColumns=True)
            .groupBy(key_columns)
            .agg(
                F.max("_place").alias("_place"),
                bool_or(isnull("_place")).alias("_is_listed"),
            )
            .dropna(subset="_place")
        )
        word_index, bit_mask = _word_and_bit(col("_place"))
        bitmap = observed_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(when(col("_is_listed"), bit_mask).otherwise(0)).alias("listed"),
            bit_or(when(~col("_is_listed"), bit_mask).otherwise(0)).alias("other"),
        )
        self._bitmap = checkpoint_to_storage(bitmap) if reused else bitmap

    def listed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the key set."""
        return self._by_bit(df, "listed & ~other", "left_semi").union(
            self.undecided(df, "left_semi")
        )

    def surely_unlisted(self, df: DataFrame) -> DataFrame:
        """Return the rows whose bit holds no listed key. The remaining unlisted rows are resolved by `undecided`."""
        return self._by_bit(df, "listed", "left_anti")

    def undecided(self, df: DataFrame, how: str) -> DataFrame:
        """Resolve hash collisions by joining the affected rows to the keys. `how` is 'left_semi' or 'left_anti'."""
        return join_keys(
            self._by_bit(df, "listed & other", "left_semi"), self._keys, how
        )

    def _by_bit(self, df: DataFrame, bits_expr: str, how: str) -> DataFrame:
        bitmap = self._bitmap.select("_word", expr(bits_expr).alias("_bits")).filter(
            "_bits != 0"
        )
        word_index, bit_mask = _word_and_bit(self._place)
        return df.join(
            broadcast(bitmap),
            (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
            how,
        )


def _word_and_bit(position: Column) -> tuple[Column, Column]:
    return shiftright(position, 6), call_function(
        "shiftleft", lit(1).cast("long"), (position % 64).cast("int")
    )
