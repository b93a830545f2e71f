"""Resolution of each spatial object's parent chain: section, levee and levee system.

The functions take *assets*: records with :data:`COLUMNS` extracted as top-level columns. The only large join, from
objects to sections, is salted to handle skew when many objects reference the same section or have none.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, isnull, lit, when

from embank.conventions import LEVEE, SECTION, SYSTEM
from embank.functions.binding import is_in
from embank.operators.profile import SCALAR, is_scalar
from embank.operators.records import TABLE_KEY, of_class
from embank.operators.skew import join_salted
from embank.sources.scratch import stage

CLASSES = (SECTION, LEVEE, SYSTEM)
COLUMNS = ("designation", "linearid", "digueid", "systemeendiguementid")


def build_section_chains(assets: DataFrame) -> DataFrame:
    """Return one row per section: ``(tenant, section_id, levee_id, system_id, system_name, missing_id)``.

    ``levee_id`` and ``system_id`` are null from the first unmatched foreign key onward; ``missing_id`` holds that key.
    """
    record_id = col("_id")
    sections = of_class(assets, SECTION).select(
        "tenant", record_id.alias("section_id"), "digueid"
    )
    levees = of_class(assets, LEVEE).select(
        "tenant",
        record_id.alias("digueid"),
        record_id.alias("levee_id"),
        "systemeendiguementid",
    )
    systems = of_class(assets, SYSTEM).select(
        "tenant",
        record_id.alias("systemeendiguementid"),
        record_id.alias("system_id"),
        coalesce("designation", "tenant").alias("system_name"),
    )
    levees_with_systems = levees.join(
        systems, ["tenant", "systemeendiguementid"], "left"
    )
    chains = sections.join(levees_with_systems, ["tenant", "digueid"], "left")
    missing_id = when(isnull("levee_id"), col("digueid")).when(
        isnull("system_id"), col("systemeendiguementid")
    )
    return chains.select(
        "tenant",
        "section_id",
        "levee_id",
        "system_id",
        "system_name",
        missing_id.alias("missing_id"),
    )


def build_complete_chains(assets: DataFrame) -> DataFrame:
    """Return the rows of :func:`build_section_chains` that resolve to a system."""
    return (
        build_section_chains(assets).filter(isnotnull("system_id")).drop("missing_id")
    )


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one of two DataFrames. Each input must already be deduplicated."""
    return (
        left.union(right)
        .groupBy(*left.columns)
        .count()
        .filter(col("count") == 1)
        .drop("count")
    )


def find_changed_sections(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(tenant, linearid)`` for sections whose system was added, removed or renamed between asset snapshots."""
    columns = ("tenant", col("section_id").alias("linearid"), "system_name")
    return symmetric_difference(
        build_complete_chains(old).select(*columns),
        build_complete_chains(new).select(*columns),
    ).drop("system_name")


def find_chained_tables_from_profile(profile: DataFrame) -> DataFrame:
    """Compute the result of :func:`find_chained_tables` from a column profile."""
    chain_columns = profile.filter(
        col("column_name").isin("designation", "linearid") & (col("kind") == SCALAR)
    )
    return (
        chain_columns.filter(col("cls") != SECTION)
        .groupBy(*TABLE_KEY)
        .count()
        .filter("count = 2")
        .drop("count")
    )


def find_chained_tables(assets: DataFrame) -> DataFrame:
    """Return ``(tenant, cls)`` for the tables whose records require a complete chain.

    These are the non-section tables in which both ``designation`` and ``linearid`` hold scalar values.
    """
    has_chain_columns = (is_scalar("designation") & is_scalar("linearid")).alias(
        "uses_both"
    )
    tables = (
        assets.filter(col("cls") != SECTION).groupBy(*TABLE_KEY).agg(has_chain_columns)
    )
    return stage(tables.filter("uses_both").select(*TABLE_KEY))


def attach_chains(
    objects: DataFrame, chains: DataFrame, chained_tables: DataFrame
) -> DataFrame:
    """Add ``needs_chain`` and the chain columns to each object. The chain columns are null if no section matches."""
    chains = chains.withColumn("linearid", col("section_id"))
    return (
        join_salted(objects, chains, ["tenant", "linearid"], "_id", how="left")
        .join(
            chained_tables.withColumn("needs_chain", lit(True)), list(TABLE_KEY), "left"
        )
        .withColumn("needs_chain", isnotnull("needs_chain"))
    )


def link_objects(assets: DataFrame, spatial_classes: Iterable[str]) -> DataFrame:
    """Join records of the spatial classes to their chains. ``assets`` is read several times, so stage it first."""
    objects = assets.filter(is_in("cls", spatial_classes))
    return attach_chains(
        objects, build_section_chains(assets), find_chained_tables(objects)
    )


def is_orphan() -> Column:
    """Return whether a linked object requires a complete chain but lacks one."""
    return col("needs_chain") & isnull("system_id")


def qualified_designation() -> Column:
    """Prefix the object's designation with its system name and a space. A null designation stays null."""
    return concat("system_name", lit(" "), "designation")


def qualify(linked_objects: DataFrame) -> DataFrame:
    """Drop orphans and prefix the designation with the system name for objects that require a chain."""
    needs_chain = col("needs_chain")
    return linked_objects.filter(~is_orphan()).withColumns(
        {
            "system_id": when(needs_chain, col("system_id")),
            "designation": when(needs_chain, qualified_designation()).otherwise(
                col("designation")
            ),
        }
    )


def find_orphans(linked_objects: DataFrame) -> DataFrame:
    """Return the objects that :func:`qualify` drops, with the ``broken_link`` and its unmatched key, ``missing_id``."""
    is_section_missing = isnull("section_id")
    return linked_objects.filter(is_orphan()).withColumns(
        {
            "broken_link": when(is_section_missing, "section")
            .when(isnull("levee_id"), "levee")
            .otherwise("system"),
            "missing_id": when(is_section_missing, col("linearid")).otherwise(
                col("missing_id")
            ),
        }
    )
