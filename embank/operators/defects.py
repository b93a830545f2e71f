"""Defect state over time, with aggregates per section, levee, system and tenant."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    make_date,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    year,
)

from embank.conventions import (
    DEFECT,
    SECTION,
    URGENCY_LEVELS,
    URGENCY_LOOKUP,
    URGENT_LEVEL,
)
from embank.functions.binding import (
    cache_expression,
    let,
    with_struct_fields,
    with_columns_evaluated_once,
)
from embank.functions.json_text import parse_object_array
from embank.functions.text import as_date, extract_code
from embank.operators import hierarchy, shapes
from embank.operators.records import of_class

COLUMNS = ("observations", "date_fin")
SECTION_KEY = ("tenant", "section_id")
GRID_SIZES_M = (100, 1000, 10000)


@cache_expression
def parse_observations() -> Column:
    """Parse the ``observations`` JSON array. Elements that are not objects become null."""
    return parse_object_array(col("observations"))


def get_rated_observations(observations: Column) -> Column:
    """Return observations with a valid date and urgency as ``struct<day, _pos, level>``, sorted by date and position."""

    def to_rating(observation: Column, index: Column) -> Column:
        code = extract_code(observation["urgenceid"])
        level = when(code.isin(*URGENCY_LEVELS), code.try_cast("int"))
        return struct(
            as_date(observation["date"]).alias("day"),
            (index + 1).alias("_pos"),
            level.alias("level"),
        )

    ratings = transform(observations, to_rating)
    return sort_array(
        F.filter(
            ratings,
            lambda rating: rating["day"].isNotNull() & rating["level"].isNotNull(),
        )
    )


def is_open() -> Column:
    """Return whether a defect is open, meaning it has no valid end date."""
    return as_date(col("date_fin")).isNull()


def with_rating(defects: DataFrame) -> DataFrame:
    """Replace ``observations`` with ``n_observations``, the latest ``urgency`` and its ``rated_on`` date."""

    def summarize(observations: Column) -> Column:
        count = coalesce(
            array_size(F.filter(observations, lambda obs: obs.isNotNull())), lit(0)
        )
        return struct(
            count.alias("n_observations"),
            try_element_at(get_rated_observations(observations), lit(-1)).alias(
                "latest"
            ),
        )

    return with_struct_fields(defects, let(parse_observations(), summarize)).select(
        *(name for name in defects.columns if name != "observations"),
        "n_observations",
        col("latest.level").alias("urgency"),
        col("latest.day").alias("rated_on"),
    )


def with_state(defects: DataFrame) -> DataFrame:
    """Apply :func:`with_rating` and add an ``is_open`` flag."""
    return with_rating(defects).withColumn("is_open", is_open())


def get_current_state(defects: DataFrame, codes: DataFrame) -> DataFrame:
    """Return the current state of each defect, including its urgency label."""
    labels = codes.filter(
        (col("tableref") == URGENCY_LOOKUP) & col("code").isin(*URGENCY_LEVELS)
    ).select(
        col("code").try_cast("int").alias("urgency"),
        col("libelle").alias("urgency_label"),
    )
    labelled = with_state(defects).join(labels, "urgency", "left")
    return labelled.select(
        "tenant",
        "_id",
        "n_observations",
        "urgency",
        "rated_on",
        "urgency_label",
        "is_open",
    )


def summarize_urgency_transitions(defects: DataFrame) -> DataFrame:
    """Compute the count, share and mean elapsed days of each transition between urgency levels, per tenant."""

    def build_transitions(history: Column) -> Column:
        def to_transition(current: Column, index: Column) -> Column:
            previous = history[index]
            days = datediff(current["day"], previous["day"])
            return struct(
                previous["level"].alias("from_level"),
                current["level"].alias("to_level"),
                days.alias("days"),
            )

        return transform(F.slice(history, 2, size(history)), to_transition)

    counts = (
        defects.select(
            "tenant",
            inline(
                let(get_rated_observations(parse_observations()), build_transitions)
            ),
        )
        .groupBy("tenant", "from_level", "to_level")
        .agg(F.count("*").alias("n_transitions"), avg("days").alias("mean_days"))
    )
    from_level_total = F.sum("n_transitions").over(
        Window.partitionBy("tenant", "from_level")
    )
    return counts.withColumn("share", col("n_transitions") / from_level_total)


def compute_monthly_backlog(defects: DataFrame) -> DataFrame:
    """Count opened, closed and still-open defects per tenant and month, including months with no activity.

    The window runs over monthly aggregates rather than defects, so its size is bounded by the number of months.
    """

    def make_event(day: Column, opened: int) -> Column:
        month = year(day) * 12 + F.month(day) - 1
        return struct(
            month.alias("month"),
            lit(opened).alias("opened"),
            lit(1 - opened).alias("closed"),
        )

    start = col("start")
    end = col("end")
    month = col("month")
    with_dates = with_columns_evaluated_once(
        defects, start=as_date(col("date_debut")), end=as_date(col("date_fin"))
    )
    events = array(
        make_event(start, 1), make_event(when(end.isNotNull(), greatest(start, end)), 0)
    )
    month_window = Window.partitionBy("tenant").orderBy("month")
    active_months = (
        with_dates.filter(start.isNotNull())
        .select("tenant", inline(events))
        .filter(month.isNotNull())
        .groupBy("tenant", "month")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("n_open", F.sum(col("opened") - col("closed")).over(month_window))
        .withColumn("until", coalesce(lead(month).over(month_window) - 1, month))
    )
    report_month = col("shown")
    return active_months.withColumn("shown", explode(sequence(month, "until"))).select(
        "tenant",
        make_date(floor(report_month / 12), report_month % 12 + 1, lit(1)).alias(
            "month_start"
        ),
        when(report_month == month, col("opened")).otherwise(0).alias("n_opened"),
        when(report_month == month, col("closed")).otherwise(0).alias("n_closed"),
        "n_open",
    )


def _section_id() -> Column:
    """Return the section id: ``_id`` for a section, ``linearid`` for any other record."""
    return (
        when(col("cls") == SECTION, col("_id"))
        .otherwise(col("linearid"))
        .alias("section_id")
    )


def compute_inspection_gaps(records: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute each section's visit day count, last visit and longest gap from the observations of its records.

    Visits are deduplicated by day first, so the window size is bounded by the number of days, even for a hot section.
    """

    def make_visit(section_id_col: str, day: Column) -> Column:
        return struct(col(section_id_col).alias("section_id"), day.alias("day"))

    visits = transform(
        parse_observations(), lambda obs: make_visit("linearid", as_date(obs["date"]))
    )
    valid_visits = coalesce(
        F.filter(visits, lambda visit: visit["day"].isNotNull()), array()
    )
    # Emit a placeholder row with a null day for each section to avoid a second scan of the records.
    placeholder = when(
        col("cls") == SECTION, array(make_visit("_id", lit(None).cast("date")))
    ).otherwise(array())
    visit_days = (
        records.select("tenant", inline(concat(valid_visits, placeholder)))
        .filter(isnotnull("section_id"))
        .distinct()
    )
    gap = datediff(
        "day", lag("day").over(Window.partitionBy(*SECTION_KEY).orderBy("day"))
    )
    return (
        visit_days.withColumn("gap", gap)
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("day").cast("int").alias("n_visit_days"),
            F.max("day").alias("last_visit"),
            F.max("gap").alias("longest_gap_days"),
            datediff(lit(as_of), F.max("day")).alias("days_since"),
            bool_or(isnull("day")).alias("is_section"),
        )
        .filter("is_section")
        .drop("is_section")
    )


def count_defects_per_section(records: DataFrame) -> DataFrame:
    """Count total, open, urgent and open urgent defects per section, with its ``length_m`` (0 unless it is a line).

    Sections and defects are combined in one partial aggregation instead of a join, to avoid skew on hot sections.
    """
    is_section = col("cls") == SECTION
    is_defect = col("cls") == DEFECT
    sections_and_defects = of_class(records, SECTION, DEFECT).withColumns(
        {
            "geometry": when(is_section, col("geometry")),
            "observations": when(is_defect, col("observations")),
        }
    )
    is_urgent = col("urgency") >= URGENT_LEVEL
    return (
        with_state(shapes.with_shape(sections_and_defects))
        .groupBy("tenant", _section_id())
        .agg(
            bool_or(is_section).alias("is_section"),
            coalesce(F.max("length_m"), lit(0.0)).alias("length_m"),
            count_if(is_defect).alias("n_defects"),
            count_if(is_defect & col("is_open")).alias("n_open"),
            count_if(is_urgent).alias("n_urgent"),
            count_if(is_urgent & col("is_open")).alias("n_open_urgent"),
        )
        .filter("is_section")
        .drop("is_section")
    )


def roll_up_hierarchy(records: DataFrame) -> DataFrame:
    """Roll up the length and defect counts of sections with a complete chain to levee, system and tenant level.

    ``records`` is read several times, so stage it first.
    """
    level_columns = {
        "section": "section_id",
        "levee": "levee_id",
        "system": "system_id",
        "tenant": "tenant",
    }
    sections = count_defects_per_section(records).join(
        hierarchy.build_complete_chains(records), list(SECTION_KEY)
    )
    metrics = ("length_m", "n_defects", "n_open_urgent")
    grouped = sections.groupingSets(
        [sorted({"tenant", id_col}) for id_col in level_columns.values()],
        *level_columns.values(),
    )
    return grouped.agg(
        F.count("*").alias("n_sections"), *(F.sum(name).alias(name) for name in metrics)
    ).select(
        "tenant",
        coalesce(
            *(when(isnotnull(id_col), level) for level, id_col in level_columns.items())
        ).alias("level"),
        coalesce(*level_columns.values()).alias("node_id"),
        "n_sections",
        *metrics,
        try_divide(1000 * col("n_defects"), col("length_m")).alias("defects_per_km"),
    )


def build_density_grid(
    defects: DataFrame, cell_sizes_m: tuple[int, ...] = GRID_SIZES_M
) -> DataFrame:
    """Aggregate defects by square grid cell across all tenants, for each cell size."""
    anchored = with_state(shapes.with_anchor(defects)).withColumn(
        "cell_m", explode(lit(list(cell_sizes_m)))
    )
    cell_index = (
        floor(col(axis) / col("cell_m")).alias(f"cell_{axis}") for axis in "xy"
    )
    return anchored.groupBy("cell_m", *cell_index).agg(
        F.count("*").alias("n_defects"),
        count_if("is_open").alias("n_open"),
        F.max(when(col("is_open"), col("urgency"))).alias("max_urgency"),
        count_distinct("tenant").alias("n_tenants"),
    )
