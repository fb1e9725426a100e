"""Hash digests for comparing rows without shuffling their full contents."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, sha2, struct, unhex, xxhash64
from pyspark.sql.types import StructType

from smeltery.functions.names import column
from smeltery.functions.schemas import match_fields


def row_digest(schema: StructType) -> Column:
    """Hash all columns to 128 bits. Collision probability is about 1e-15 for a trillion rows."""
    field_paths = [path for path, _, _ in match_fields(schema, schema)]
    # xxhash64 skips nulls, so include null flags to distinguish (x, null) from (null, x).
    null_mask_hash = xxhash64(*[column(*path).isNull() for path in field_paths])
    hash_inputs = [null_mask_hash, *map(column, schema.names)]
    return struct(
        *[xxhash64(lit(half), *hash_inputs).alias(half) for half in ("high", "low")]
    )


def bytes_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest, which resists collisions even for adversarial input."""
    return unhex(sha2(content, 256))
