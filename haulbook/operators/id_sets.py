"""Filter and join a large table against a large set of ids with minimal shuffling.

Id sets too large to broadcast as rows are broadcast as bitmaps. Dense sequential ids use a compact, exact bitmap
with one bit per id in each occupied block. Sparse ids use a Bloom filter of bounded size instead, and only the rows
that pass it are shuffled for an exact join. Both strategies give the same result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import broadcast_within_limit
from haulbook.session import BROADCAST_ROWS
from haulbook.sources.scratch import pin, materialize_with_count

_BLOCK_BITS = 10
_BLOCK_WORDS = 2**_BLOCK_BITS // 64
# Each bitmap block counts as this many rows toward the broadcast limit.
_ROWS_PER_BLOCK = 2
# Up to this fraction of the broadcast limit, building a bitmap is not worth the extra pass.
_UNPACKED_SHARE = 1 / 16


class _BitmapFilter(NamedTuple):
    """A bitmap stored as `_slot` and `_bits` rows, with SQL expressions for an id's slot and membership test."""

    bits: DataFrame
    slot: str
    is_set: str
    is_exact: bool

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        joined = df.join(F.broadcast(self.bits), F.expr(f"{self.slot} = _slot"), "left")
        return joined.withColumn(flag_column, F.expr(f"({self.is_set}) IS TRUE")).drop(
            "_slot", "_bits"
        )

    def sift(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.bits),
            F.expr(f"{self.slot} = _slot AND {self.is_set}"),
            how,
        )


def _build_exact_bitmap(
    ids: DataFrame, column: str, id_count: int, max_blocks: int
) -> _BitmapFilter | None:
    """Build an exact bitmap of the ids, or return None if they occupy too many blocks."""
    slot = f"shiftright({column}, {_BLOCK_BITS})"
    bit = f"shiftleft(1L, int({column} & 63))"
    if (
        id_count > max_blocks
        and ids.selectExpr(f"approx_count_distinct({slot})").first()[0] > max_blocks
    ):
        return None
    word_index = f"int(shiftright({column}, 6) & {_BLOCK_WORDS - 1})"
    words = ", ".join(
        f"bit_or(IF({word_index} = {i}, {bit}, 0L))" for i in range(_BLOCK_WORDS)
    )
    # Repartition first: the ids are much cheaper to shuffle than the sparse blocks from partial aggregation.
    by_block = (
        ids.selectExpr(column, f"{slot} AS _slot").repartition("_slot").groupBy("_slot")
    )
    blocks, block_count = materialize_with_count(
        by_block.agg(F.expr(f"array({words}) AS _bits"))
    )
    return (
        _BitmapFilter(blocks, slot, f"_bits[{word_index}] & {bit} != 0", True)
        if block_count <= max_blocks
        else None
    )


def _build_bloom_filter(ids: DataFrame, column: str, slot_count: int) -> _BitmapFilter:
    slot = f"pmod(xxhash64(bigint({column})), {slot_count})"
    mask = " | ".join(
        f"shiftleft(1L, shiftright(hash(bigint({column})), {shift}) & 63)"
        for shift in (0, 6, 12)
    )
    words = pin(
        ids.groupBy(F.expr(f"{slot} AS _slot")).agg(F.expr(f"bit_or({mask}) AS _bits"))
    )
    return _BitmapFilter(words, slot, f"({mask}) & ~_bits = 0", False)


@dataclass(frozen=True)
class IdSet:
    """A set of integer ids. `ids` has a single column, named by `column`, and at most `size` rows."""

    column: str
    ids: DataFrame
    size: int

    @cached_property
    def _sieve(self) -> _BitmapFilter | None:
        """The exact bitmap or Bloom filter for the ids, or None when a direct join is preferable."""
        limit = BROADCAST_ROWS.of(self.ids.sparkSession)
        if limit <= 0 or self.size <= _UNPACKED_SHARE * limit:
            return None
        bitmap = _build_exact_bitmap(
            self.ids, self.column, self.size, limit // _ROWS_PER_BLOCK
        )
        return (
            bitmap
            if bitmap or self.size <= limit
            else _build_bloom_filter(self.ids, self.column, limit)
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(broadcast_within_limit(self.ids, self.size), self.column, how)

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose id is in the set (semi join)."""
        if not self._sieve:
            return self._join(df, "left_semi")
        candidates = self._sieve.sift(df, "left_semi")
        return (
            candidates if self._sieve.is_exact else self._join(candidates, "left_semi")
        )

    def omit(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose id is null or not in the set (anti join)."""
        if not self._sieve:
            return self._join(df, "left_anti")
        unmatched = self._sieve.sift(df, "left_anti")
        if self._sieve.is_exact:
            return unmatched
        return unmatched.unionByName(
            self._join(self._sieve.sift(df, "left_semi"), "left_anti")
        )

    def mark(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add `flag_column`, indicating whether each row's id is in the set. `ids` must not contain duplicates."""
        if self._sieve and self._sieve.is_exact:
            return self._sieve.mark(df, flag_column)
        flags = broadcast_within_limit(
            self.ids.withColumn(flag_column, F.lit(True)), self.size
        )
        return self.left_join(df, flags).withColumn(
            flag_column, F.isnotnull(flag_column)
        )

    def left_join(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join `lookup`, whose ids must all be in the set. Rows that cannot match bypass the join."""
        if not self._sieve:
            return df.join(lookup, self.column, "left")
        joined = self._sieve.sift(df, "left_semi").join(lookup, self.column, "left")
        return joined.unionByName(
            self._sieve.sift(df, "left_anti"), allowMissingColumns=True
        )
