"""Stateful, ordered processing of row groups, where each result depends on the preceding rows.

Use a sweep only for logic that joins and aggregations cannot express. Callers reduce each group first, so that a hot
client or bed key does not produce an oversized group.
"""

import sys
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ROWS_PER_BATCH = 10_000


def sweep_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Stream each group's sorted rows through `func` as named tuples, and prefix each output tuple with the `keys`.

    Dates are passed and returned as epoch days. `func` is pickled by value so that executors do not need this package
    installed, which means it must not depend on other modules in the package.
    """
    columns = [*keys, *(column for column in df.columns if column not in keys)]
    num_keys = len(keys)
    output_schema = StructType(
        [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    ).toNullable()
    arrow_type = pa.struct(to_arrow_schema(output_schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_cls = namedtuple("Row", columns)
        rows = (
            row
            for batch in batches
            for row in map(row_cls, *(column.to_pylist() for column in batch.columns))
        )
        results = (
            key + result
            for key, group in groupby(rows, lambda row: row[:num_keys])
            for result in func(group)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, arrow_type))

    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])
    epoch_day_cols = {
        column: unix_date(column)
        for column, data_type in df.dtypes
        if data_type == "date"
    }
    sorted_df = (
        df.withColumns(epoch_day_cols)
        .select(columns)
        .repartition(*keys)
        .sortWithinPartitions(*keys, *order)
    )
    return sorted_df.mapInArrow(process_partition, output_schema)
