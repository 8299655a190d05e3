"""Wire codecs of the message log: built-in expressions, and for doubles an Arrow function.

Record keys are 4-byte big-endian signed ints; turnover values are 8-byte
big-endian IEEE 754 doubles; station values are compact JSON with the wire
names in declared order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from dockpulse.schemas import STATION_COLUMNS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_to_be4(c) -> Column:
    """INT -> 4 bytes, big-endian two's complement (NULL stays NULL)."""
    x = _col(c).cast("bigint")
    return F.unhex(F.substring(F.lpad(F.hex(x), 16, "0"), 9, 8))


def be4_to_int(c) -> Column:
    """4 bytes, big-endian signed -> INT; NULL unless exactly 4 bytes."""
    b = _col(c)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))


@F.arrow_udf(BinaryType())
def double_to_be8(values: pa.Array) -> pa.Array:
    """DOUBLE -> 8 bytes, IEEE 754 binary64, big-endian, a column at a time; every NaN has the same bytes."""
    doubles = values.fill_null(0.0).to_numpy(zero_copy_only=False)
    swapped = np.where(np.isnan(doubles), np.nan, doubles).astype(">f8")
    encoded = pa.Array.from_buffers(pa.binary(8), len(values), [None, pa.py_buffer(swapped.tobytes())]).cast(pa.binary())
    return pc.if_else(values.is_valid(), encoded, None)


def station_json(prefix: str = "") -> Column:
    """The 13 station fields as one compact JSON object, in declared order.

    NULL fields are omitted by to_json; callers only encode valid stations.
    """
    return F.to_json(F.struct(*[F.col(prefix + c).alias(c) for c in STATION_COLUMNS]))
