"""Exact integer arithmetic and strict parsing of numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division that stays exact beyond 2^53, unlike `/`, which casts to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash `columns` to a deterministic bucket number from 0 to `n_buckets` - 1."""
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def bitmask_index(value: Column) -> Column:
    """Return the index of the 64-bit mask that holds `value` in a bitset."""
    return F.shiftright(value, 6)


def bitmask_bit(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for `value` set."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits, ignoring surrounding spaces. Return null if invalid or out of range."""
    return F.regexp_extract(text, r"\A *([+-]?[0-9]+) *\z", 1).try_cast(data_type)


def parse_count(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, or return null. The digit limit leaves headroom for addition."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
