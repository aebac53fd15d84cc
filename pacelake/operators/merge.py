"""Keyed upserts that support partial updates and out-of-order changes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from pacelake.schemas import to_ddl

# Metadata column that tracks the version of each value in a row.
VERSIONS_COLUMN = "_versions"


def get_versions_schema(columns: Iterable[str], version_type: str) -> dict[str, str]:
    """Return the name and type of the versions column that `apply_patches` requires to track the given columns."""
    return {VERSIONS_COLUMN: f"struct<{to_ddl(dict.fromkeys(columns, version_type))}>"}


def as_patches(
    changes_df: DataFrame,
    keys: Sequence[str],
    version: Column,
    update_conditions: Mapping[str, Column],
) -> DataFrame:
    """Convert changes with unique keys to patches. `update_conditions` maps each column to whether a change sets it.

    Each patch column is a `(version, value)` struct or null, which distinguishes "set to null" from "unchanged".
    """
    version = version.alias("version")
    return changes_df.select(
        *keys,
        *(
            _build_versioned_value(name, is_set, version).alias(name)
            for name, is_set in update_conditions.items()
        ),
    )


def reduce_to_patches(
    changes_df: DataFrame,
    keys: Sequence[str],
    version: Column,
    update_conditions: Mapping[str, Column],
    *tiebreakers: str,
) -> DataFrame:
    """Compact a change log to one patch per key, as if changes were applied in order of version, then `tiebreakers`.

    The latest change per column is aggregated map-side, so duplicates and hot keys are reduced before the shuffle.
    """
    version = version.alias("version")
    latest_values = {
        name: F.max(_build_versioned_value(name, is_set, version, *tiebreakers))
        for name, is_set in update_conditions.items()
    }
    return changes_df.groupBy(*keys).agg(
        *(
            (value.dropFields(*tiebreakers) if tiebreakers else value).alias(name)
            for name, value in latest_values.items()
        )
    )


def apply_patches(
    target_df: DataFrame, patches_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Upsert patches by key. Columns that a patch doesn't set keep their value, or are null in inserted rows.

    A patch never overwrites a value with a newer version. If either version is null, the patch is applied.
    """
    patch_columns = [name for name in patches_df.columns if name not in keys]
    value_exprs = {name: name for name in target_df.columns}
    version_exprs = {
        name: f"{VERSIONS_COLUMN}.{name}"
        for name in target_df.schema[VERSIONS_COLUMN].dataType.names
    }
    for name in patch_columns:
        patch_field = f"_patch.{name}"
        current_version = version_exprs[name]
        value_exprs[name] = (
            f"if({patch_field} IS NULL OR {patch_field}.version < {current_version}, {name}, {patch_field}.value)"
        )
        version_exprs[name] = f"greatest({current_version}, {patch_field}.version)"
    value_exprs[VERSIONS_COLUMN] = (
        f"struct({', '.join(f'{version} AS {name}' for name, version in version_exprs.items())})"
    )
    joined_df = target_df.join(
        patches_df.select(*keys, struct(*patch_columns).alias("_patch")), keys, "full"
    )
    return joined_df.selectExpr(
        *(f"{value} AS {name}" for name, value in value_exprs.items())
    )


def _build_versioned_value(name: str, is_set: Column, *order: Column | str) -> Column:
    return when(is_set, struct(*order, col(name).alias("value")))
