"""Quantisation grids over all doubles, for ranking values without a single-partition sort."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillgauge.functions.sql import literal, quoted

DOUBLE_BITS = 53

# Significant bits of three progressively finer grids. The first has 4,096 cells per power of two,
# each cell covers about a million cells of the next grid, and the last grid is exact.
GRID_BITS = (13, 33, DOUBLE_BITS)

# Four grids, starting with 1/16 as many cells. The second still distinguishes all monetary amounts below 100,000.
COARSE_GRID_BITS = (9, 25, 41, DOUBLE_BITS)

# Spark's fast hash map uses a double's low bits, which rounding zeroes. This multiplier repopulates them to avoid collisions.
_HASH_MULTIPLIER = 0.6180339887498949


def grid_cell(name: str, bits: int) -> Column:
    """Return an order-preserving bin key from the leading significant bits of a finite double column.

    Grouping by this key bins values of any magnitude without knowing their range in advance. Values
    are scaled down to prevent overflow, then rounded with Veltkamp's splitting (Dekker, 1971).
    """
    if bits >= DOUBLE_BITS:
        return expr(quoted(name))
    dropped_bits = DOUBLE_BITS - bits
    scaled = f"({quoted(name)} * {literal(2.0 ** -(dropped_bits + 1))})"
    product = f"({scaled} * {literal(2.0**dropped_bits + 1)})"
    return expr(f"({product} - ({product} - {scaled})) * {literal(_HASH_MULTIPLIER)}")
