"""Column expressions that several operators share, made of built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def sanitize_text(column: str = "text") -> Column:
    """A text column with null as the empty text and broken UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body uses it."""
    return F.transform(F.array(value), lambda held: body(held))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """For each integer of an array, ``combine`` folded over those before it, starting from 0.

    Appending to an array copies it, so the folding is done in blocks.
    """

    def scan(items: Column, start: Column) -> Column:
        def step(done: Column, item: Column) -> Column:
            return F.concat(done, F.array(combine(F.element_at(done, -1), item)))

        folded = F.aggregate(items, F.array(start).cast("array<int>"), step)
        return F.slice(folded, 1, F.size(items))

    def across(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(
            F.zip_with(blocks, let(totals, lambda each: scan(each, F.lit(0))), scan)
        )

    firsts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_BLOCK_SIZE))
    return let(
        F.transform(firsts, lambda first: F.slice(values, first, _BLOCK_SIZE)), across
    )
