"""What the corpus operators share on the Spark side: keys, bounded batches and scratch tables."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payflow import storage
from payflow.llm import arrays
from payflow.operators.bloom import with_bloom_match
from payflow.session import settings_in_force

# Tables of findings name a document by these columns, which also tell apart rows that share an id.
KEY = ["doc_rank", "text_hash"]
NULL_ID_RANK = 2**63 - 1
CHUNK_BYTES = 1 << 20

_SAMPLE_RESOLUTION = 1 << 40


def text_bytes(column: str = "text") -> Column:
    """A text's UTF-8 bytes as stored; none for null."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def valid_text(column: str = "text") -> Column:
    """A text that Python can decode: null is empty, and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def key_expressions() -> list[Column]:
    """The values of ``KEY`` for a table of documents. Neither is ever null."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_RANK))
    return [rank, F.xxhash64(text_bytes())]


def select_with_key(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """The documents' ``KEY`` and these columns, without any other."""
    return documents.select(*map(Column.alias, key_expressions(), KEY), *columns)


def temp_column_name() -> str:
    """A name for a working column that no column of the caller has."""
    return f"_{uuid.uuid4().hex}"


def left_join_by_key(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Every document with the other columns of its one row in ``findings``, or with nulls."""
    added = {name: temp_column_name() for name in findings.columns if name not in KEY}
    joined = _joined(documents, findings.withColumnsRenamed(added), "left")
    return joined.withColumns({name: F.col(added[name]) for name in added}).drop(
        *added.values()
    )


def split_candidate_matches(
    documents: DataFrame, findings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The documents that may be among the findings, and those that surely are not."""
    flag = temp_column_name()
    wanted = findings.select(F.xxhash64(*KEY))
    flagged = with_bloom_match(documents, F.xxhash64(*key_expressions()), wanted, flag)
    return flagged.filter(F.col(flag)).drop(flag), flagged.filter(~F.col(flag)).drop(
        flag
    )


def only(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents whose ``KEY`` is in the stored ``findings``. Few others are shuffled."""
    return _joined(
        split_candidate_matches(documents, findings)[0],
        findings.select(*KEY),
        "left_semi",
    )


def anti_join_by_key(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """The documents whose ``KEY`` is not in the stored ``findings``. Few of them are shuffled."""
    possible, others = split_candidate_matches(documents, findings)
    return others.union(_joined(possible, findings.select(*KEY), "left_anti"))


def with_struct_fields(rows: DataFrame, record: Column) -> DataFrame:
    """The rows with each field of a struct as a column. The struct is computed once."""
    name = temp_column_name()
    extended = rows.withColumn(name, record)
    fields = extended.schema[name].dataType.names
    return extended.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often a lambda in the body runs."""
    return F.transform(F.array(value), body)[0]


def in_sample(share: float, *identity: Column | str) -> Column:
    """True for about this share of the rows, and for the same ones however they are partitioned."""
    return (
        F.pmod(F.xxhash64(*identity), F.lit(_SAMPLE_RESOLUTION))
        < share * _SAMPLE_RESOLUTION
    )


def iter_chunks(values: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Texts in slices of ``limit`` bytes, or lists in slices of as many elements; none is cut."""
    length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    sizes = length(values).fill_null(0).to_numpy()
    return (values[part] for part in arrays.slice_by_size(sizes, limit))


def chunked_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str, limit: int = CHUNK_BYTES
) -> Callable[[Column], Column]:
    """A column function that applies ``function`` to ``chunks`` of its argument.

    It is declared nondeterministic only so that Catalyst does not copy it into later filters.
    """

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(chunk) for chunk in iter_chunks(values, limit)]
        )

    return F.arrow_udf(apply, result_type).asNondeterministic()


def map_groups(
    rows: DataFrame,
    keys: list[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[pa.RecordBatch]],
    schema: str,
    batch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``function`` to batches of whole groups, with the bounds of the groups in each.

    For masses of small groups, which one call each would not repay. The caller bounds their size.
    """

    def groups_in(batch: pa.RecordBatch) -> np.ndarray:
        return arrays.lengths_to_bounds(
            arrays.find_runs(*(batch[key].to_numpy() for key in keys))[1]
        )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            step = max(1, len(batch) * batch_bytes // (4 * batch.nbytes + 1))
            for start in range(0, len(batch), step):
                held.append(batch.slice(start, step))
                if sum(part.nbytes for part in held) >= batch_bytes:
                    joined = pa.concat_batches(held)
                    complete = groups_in(joined)[:-1]
                    held = [joined.slice(complete[-1])]
                    if complete[-1]:
                        yield from function(joined.slice(0, complete[-1]), complete)
        if held:
            joined = pa.concat_batches(held)
            yield from function(joined, groups_in(joined))

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(apply, schema)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared folder, free the shuffles behind them, and read them back."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return storage.materialize(rows, label)


def stores_only_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the result of a function of a DataFrame, and remove the tables it made on the way."""

    @functools.wraps(function)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        spark = rows.sparkSession
        path = storage.make_scratch_path(spark, function.__name__.strip("_"))
        with storage.scratch_space(spark):
            result = function(rows, *arguments, **options)
            with _enable_shuffle_cleanup(spark):
                result.write.parquet(path)
        return spark.read.schema(result.schema).parquet(path)

    return run


def _joined(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    # As columns rather than in the condition, or the text would be shuffled just to be hashed.
    own, other = ([temp_column_name() for _ in KEY] for _ in range(2))
    left = documents.withColumns(dict(zip(own, key_expressions())))
    right = findings.withColumnsRenamed(dict(zip(KEY, other)))
    same_document = [F.col(one) == F.col(two) for one, two in zip(own, other)]
    return left.join(right, same_document, how).drop(*own, *other)


def _enable_shuffle_cleanup(spark: SparkSession):
    return settings_in_force(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
