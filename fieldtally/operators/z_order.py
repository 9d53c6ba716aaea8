"""Z-order (Morton) encoding, used to sort sightings for spatial locality."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions.selections import Box

_AXIS_BITS = 28
_STEPS_AROUND = 2**_AXIS_BITS - 1
# The high bits of each axis identify one of 32 tiles of 45 by 45 degrees.
_TILE_BITS = 3
_AXES = {"latitude": 90, "longitude": 180}
# Each step shifts half of the bits left and masks out the copies, until the input bits alternate with zeros.
_BIT_SPREAD_MASKS = {
    16: 0x0000FFFF0000FFFF,
    8: 0x00FF00FF00FF00FF,
    4: 0x0F0F0F0F0F0F0F0F,
    2: 0x3333333333333333,
    1: 0x5555555555555555,
}


def with_z_order(sightings: DataFrame) -> DataFrame:
    """Add ``z_order``, the Morton code of each sighting's location.

    The code interleaves the bits of the two coordinates. A null coordinate is treated as the axis minimum.
    """
    columns = sightings.columns
    quantize_exprs = (
        f"bigint((least(greatest(double({axis}), -{limit}), {limit}) + {limit}) / 360 * {_STEPS_AROUND}) AS {axis}_bits"
        for axis, limit in _AXES.items()
    )
    df = sightings.selectExpr(*columns, *quantize_exprs)
    for shift, mask in _BIT_SPREAD_MASKS.items():
        spread_exprs = (
            f"({axis}_bits | shiftleft({axis}_bits, {shift})) & {mask} AS {axis}_bits"
            for axis in _AXES
        )
        df = df.selectExpr(*columns, *spread_exprs)
    return df.selectExpr(
        *columns, "latitude_bits | shiftleft(longitude_bits, 1) AS z_order"
    )


def tile() -> Column:
    """Return the tile ID encoded in the high bits of ``z_order``."""
    return F.shiftright("z_order", 2 * (_AXIS_BITS - _TILE_BITS)).cast("int")


def covering_tiles(boxes: Iterable[Box]) -> set[int]:
    """Return the IDs of the tiles that intersect any of the bounding boxes."""

    def encode_range(low: float, high: float, limit: int) -> list[int]:
        cells = (
            int((min(max(deg, -limit), limit) + limit) / 360 * _STEPS_AROUND)
            for deg in (low - 1e-9, high + 1e-9)
        )
        first, last = (cell >> _AXIS_BITS - _TILE_BITS for cell in cells)
        # Parsing binary digits as base 4 interleaves them with zeros.
        return [int(f"{index:b}", 4) for index in range(first, last + 1)]

    return {
        lat_bits | lon_bits << 1
        for box in boxes
        for lat_bits in encode_range(box.min_lat, box.max_lat, _AXES["latitude"])
        for lon_bits in encode_range(box.min_lon, box.max_lon, _AXES["longitude"])
    }
