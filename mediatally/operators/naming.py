"""Generate file names that are unique across a table, regardless of how many rows share a name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mediatally.functions.files import (
    file_extension_of,
    safe_name,
    stem,
    storage_path,
    with_suffix,
)
from mediatally.operators.joins import splittable
from mediatally.operators.ranking import number_rows, add_running_total
from mediatally.operators.rows import split_rows, stack
from mediatally.schema import column, quote, quote_names

_NUMBER_SUFFIX = r"_([1-9][0-9]*+)\z"
_RENAMED_DIR = "_renamed"
# Common file systems allow 255 bytes per name and 4,096 per path. Part of the path is reserved for the output folder.
_MAX_NAME_BYTES, _MAX_PATH_BYTES = 255, 3_500


def deduplicate_names_by_number(
    files: DataFrame, id_col: str, name_col: str
) -> DataFrame:
    """Return each file's ``safe_name``, its ``copy_number`` within that name in id order, and a unique ``saved_name``.

    The first file keeps the name. Duplicates get ``_1``, ``_2`` and so on, skipping any suffix that would collide with
    an existing file name. The k-th free suffix is k plus the count of used suffixes below it, so a running count over
    the union of files and used suffixes finds it without collecting either into a list per name.
    """
    sanitized = files.select(quote(id_col), safe_name(name_col).alias("safe_name"))
    combined = stack(
        [
            sanitized.withColumn("_is_taken", F.lit(0)),
            _find_used_suffixes(sanitized).withColumn("_is_taken", F.lit(1)),
        ]
    )
    ranked = number_rows(
        combined, ["safe_name", "_is_taken"], ["_taken", id_col], "_rank"
    )
    # Sort each used suffix after the duplicates that can still get a lower free suffix.
    numbered = ranked.withColumn(
        "copy_number", F.expr("coalesce(_taken - _rank, _rank - 1)")
    )
    with_skip_counts = add_running_total(
        numbered, ["safe_name"], ["copy_number", "_is_taken"], "_is_taken", "_skipped"
    )
    suffixed_name = with_suffix("safe_name", F.expr("copy_number + _skipped"))
    saved_name = F.when(F.col("copy_number") == 0, F.col("safe_name")).otherwise(
        suffixed_name
    )
    file_rows = with_skip_counts.filter("_is_taken = 0")
    return file_rows.select(
        quote(id_col), "safe_name", "copy_number", saved_name.alias("saved_name")
    )


def deduplicate_names_by_key(
    files: DataFrame, keys: Sequence[str], name_col: str, output_col: str
) -> DataFrame:
    """Keep the name of the first file and append the row's keys to each duplicate, as in ``photo-12-3.png``.

    This is cheaper than numbering. The results are unique as long as the original names contain no ``-``.
    """
    row_key = F.struct(*quote_names(keys))
    first_keys = files.groupBy(quote(name_col)).agg(F.min(row_key).alias("_first"))
    suffixed_name = with_suffix(name_col, F.concat_ws("-", *quote_names(keys)), "-")
    unique_name = F.when(row_key == F.col("_first"), column(name_col)).otherwise(
        suffixed_name
    )
    return files.join(splittable(first_keys), name_col).select(
        *quote_names(files.columns), unique_name.alias(output_col)
    )


def assign_unique_paths(
    files: DataFrame, id_col: str, root_col: str, folder_col: str, name_col: str
) -> DataFrame:
    """Return each file's id and a unique ``saved_path`` built from its root, folder path (if not empty) and name.

    A file falls back to a path under ``_renamed`` if it has no name, or if its path is invalid on common file systems,
    escapes its root, or collides with a folder or with a file that has a smaller id.
    """
    folder_part = F.when(
        column(folder_col) != "", F.concat(F.lit("/"), column(folder_col))
    ).otherwise("")
    path = F.col("_path")
    segments = F.split("_path", "/")
    is_valid = (
        F.forall(
            segments,
            lambda segment: ~segment.isin("", ".", "..")
            & (F.octet_length(segment) <= _MAX_NAME_BYTES),
        )
        & ~path.rlike(rf"[\\\x00]|^{_RENAMED_DIR}/")
        & (F.octet_length(path) <= _MAX_PATH_BYTES)
    )
    candidates = files.select(
        quote(id_col),
        F.concat(column(root_col), folder_part, F.lit("/"), column(name_col)).alias(
            "_path"
        ),
        F.concat(F.lit(f"{_RENAMED_DIR}/"), storage_path(id_col, name_col)).alias(
            "saved_path"
        ),
    )
    valid_df, invalid_df = split_rows(candidates, is_valid)
    parents = valid_df.select(
        F.slice(segments, 1, F.size(segments) - 1).alias("_steps")
    ).distinct()
    ancestors = F.transform(
        "_steps", lambda _, index: F.array_join(F.slice("_steps", 1, index + 1), "/")
    )
    folders = parents.select(F.explode(ancestors).alias("_path"))
    # Folder rows have a null id, so a path used by a folder gets no owning file.
    by_path = stack([valid_df, folders]).groupBy("_path")
    owners = by_path.agg(
        F.when(F.count("*") == F.count(column(id_col)), F.min(column(id_col))).alias(
            "_owner"
        )
    )
    resolved_path = F.when(column(id_col) == F.col("_owner"), path).otherwise(
        F.col("saved_path")
    )
    resolved_df = valid_df.join(splittable(owners), "_path").withColumn(
        "saved_path", resolved_path
    )
    return stack([resolved_df, invalid_df]).select(quote(id_col), "saved_path")


def _find_used_suffixes(files: DataFrame) -> DataFrame:
    """Split names such as ``a_2.csv`` into the base ``safe_name`` (``a.csv``) and the numeric suffix already in use."""
    name_stem = stem("safe_name")
    suffixes = files.select(
        F.concat(
            F.regexp_replace(name_stem, _NUMBER_SUFFIX, ""),
            file_extension_of("safe_name"),
        ).alias("safe_name"),
        F.regexp_extract(name_stem, _NUMBER_SUFFIX, 1)
        .try_cast("bigint")
        .alias("_taken"),
    )
    return suffixes.filter("_taken IS NOT NULL").distinct()
