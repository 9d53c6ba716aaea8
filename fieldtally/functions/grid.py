"""Column expressions that snap coordinates to the nearest grid node.

A node is identified by the integer indices ``row`` and ``col``, counted from the equator and the prime
meridian. Integers make exact grouping and join keys, so they are converted to degrees only for output.
"""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decimal_size_sql(size: float) -> str:
    decimal_size = Decimal(str(size))
    if not 0 < decimal_size < 10 or decimal_size % Decimal("0.1"):
        raise ValueError(
            f"a grid size must be a multiple of 0.1 degrees below 10, not {size}"
        )
    return f"CAST({decimal_size} AS DECIMAL(2, 1))"


def _snap(coordinate: str, size: float) -> str:
    return f"int(rint(double({coordinate}) / {float(size)}D))"


def grid_size(size: float) -> Column:
    """Return the grid size as an exact decimal literal."""
    return F.expr(_decimal_size_sql(size))


def node(size: float, suffix: str = "") -> list[Column]:
    """Return the ``row`` and ``col`` of a sighting's nearest node, rounding half to even."""
    return [
        F.expr(f"{_snap('latitude', size)} AS row{suffix}"),
        F.expr(f"{_snap('longitude', size)} AS col{suffix}"),
    ]


def coarser_nodes(size: float, scales: Iterable[float]) -> Column:
    """Explode a fine node into the ``scale_deg``, ``row`` and ``col`` of its parent node at each scale.

    Snapping the fine node rather than the sighting ensures that coarse cells are unions of whole fine cells.
    """
    node_structs = (
        f"named_struct('scale_deg', {_decimal_size_sql(scale)}, "
        f"'row', {_snap(f'row * {size}D', scale)}, 'col', {_snap(f'col * {size}D', scale)})"
        for scale in scales
    )
    return F.expr(f"inline(array({', '.join(node_structs)}))")


def node_degrees(size: float | str) -> list[Column]:
    """Convert ``row`` and ``col`` to exact decimal ``node_lat`` and ``node_lon``. ``size`` may be a column name."""
    size_sql = size if isinstance(size, str) else _decimal_size_sql(size)
    return [
        F.expr(f"CAST(row * {size_sql} AS DECIMAL(7, 1)) AS node_lat"),
        F.expr(f"CAST(col * {size_sql} AS DECIMAL(7, 1)) AS node_lon"),
    ]


def node_indices(size: float) -> list[Column]:
    """Convert ``node_lat`` and ``node_lon`` to ``row`` and ``col``."""
    return [
        F.expr(f"int(node_lat / {_decimal_size_sql(size)}) AS row"),
        F.expr(f"int(node_lon / {_decimal_size_sql(size)}) AS col"),
    ]
