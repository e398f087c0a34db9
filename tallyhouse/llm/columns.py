"""Helpers for computing columns from text in bounded chunks and adding them to a DataFrame."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.texts import iter_chunks


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"working_{uuid4().hex}"


def clean_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return F.make_valid_utf8(F.coalesce(quoted_col(name).cast("string"), F.lit("")))


def batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, portion: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of about ``portion`` bytes or list items."""

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, portion))
        release_memory()

    # Marked nondeterministic only to stop the optimizer from re-evaluating it for each filter on it.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({name: F.col(temp_name)[name] for name in fields}).drop(
        temp_name
    )


def to_struct_array(**fields) -> pa.StructArray:
    """Combine named NumPy or Arrow arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
