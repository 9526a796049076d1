"""Path overlap checks that prevent a job from overwriting its own inputs or other outputs.

The checks compare a job's root paths rather than the individual files under them.
"""

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, combinations, product
from pathlib import PurePosixPath

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.errors import OutputOverlapError
from tallyhouse.storage.filesystem import (
    java_array_to_strings,
    glob_paths,
    qualify_path,
    scala_seq_to_strings,
)

_QUALIFIED_PATH = re.compile(r"([^:]+):(?://([^/]*?)(?::\d+)?(?=/|$))?(.*)", re.DOTALL)


def require_disjoint_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise if an output path equals, contains or is nested in an input or another output.

    An output inside an input folder would be read as input by the next run.
    """
    sources = ((qualify_path(spark, path), *glob_paths(spark, path)) for path in inputs)
    _check_no_overlap(spark, chain.from_iterable(sources), outputs)


def require_no_input_overlap(df: DataFrame, *outputs: str) -> None:
    """Like :func:`require_disjoint_paths`, but take the inputs from the query plan of ``df``."""
    _check_no_overlap(df.sparkSession, _input_roots(df), outputs)


def _check_no_overlap(
    spark: SparkSession, sources: Iterable[str], outputs: Sequence[str]
) -> None:
    targets = [qualify_path(spark, path) for path in outputs]
    for target, other in chain(product(targets, sources), combinations(targets, 2)):
        target_path = _location(target)
        other_path = _location(other)
        if target_path.is_relative_to(other_path) or other_path.is_relative_to(
            target_path
        ):
            raise OutputOverlapError(f"the output {target} overlaps {other}")


def _input_roots(df: DataFrame) -> Iterator[str]:
    """Yield the root paths of the file scans in the analyzed plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if _has_class_name(leaf, "LogicalRelation") and _has_class_name(
            leaf.relation(), "HadoopFsRelation"
        ):
            yield from scala_seq_to_strings(leaf.relation().location().rootPaths())
        elif _has_class_name(leaf, "DataSourceV2Relation", "HiveTableRelation"):
            # These relations expose only their input files, not their root paths.
            yield from java_array_to_strings(df.sparkSession, df._jdf.inputFiles())


def _has_class_name(node: JavaObject, *class_names: str) -> bool:
    return node.getClass().getSimpleName() in class_names


def _location(qualified_path: str) -> PurePosixPath:
    """Canonicalize a path for comparison, dropping the port and resolving local symlinks."""
    scheme, host, path = _QUALIFIED_PATH.fullmatch(qualified_path).groups("")
    if scheme == "file":
        path = os.path.realpath(path)
    return PurePosixPath(scheme, f"@{host.lower()}", path.lstrip("/"))
