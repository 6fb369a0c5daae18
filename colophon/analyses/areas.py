"""Research area analyses: growth, overlap and author migration."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    nullif,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from colophon.functions.fields import null_safe_not_equal
from colophon.operators.labels import (
    apply_area_corrections,
    filter_known_area,
    require_labels,
)
from colophon.operators.papers import (
    authorship,
    authorship_outer,
    filter_conference_papers,
    filter_has_year,
    get_main_areas,
    count_papers_per_author,
)
from colophon.operators.ranking import (
    cumulative_histogram,
    rank_by_count,
    top_k_per_group,
)
from colophon.schema import ALL, UNKNOWN
from colophon.session import single_row_df
from colophon.sources.scratch import materialize

CUBE_DIMENSIONS = ("kind", "area", "decade")


def top_authors_per_area_decade(papers: DataFrame, k: int = 20) -> DataFrame:
    """Return the top ``k`` authors by paper count for each known area and decade."""
    counts = count_papers_per_author(
        filter_has_year(filter_known_area(papers)), "area", "decade"
    )
    top_authors = top_k_per_group(
        counts, ["area", "decade"], k, desc("n_papers"), "author"
    )
    return top_authors.select("area", "decade", "place", "author", "n_papers")


def cohort_rankings(papers: DataFrame, since: int = 2000) -> DataFrame:
    """Rank all authors of each known area by their total paper count from ``since`` onward."""
    known_area = nullif("area", lit(UNKNOWN)).alias("area")
    cohort_counts = (
        authorship(require_labels(papers), "year", known_area)
        .groupBy("author", "area")
        .agg(count_if(col("year") >= since).alias("n_papers"))
        .withColumn("n_papers", F.sum("n_papers").over(Window.partitionBy("author")))
        .filter(col("area").isNotNull())
        .select("area", "author", "n_papers")
    )
    return rank_by_count(materialize(cohort_counts), ["area"], "n_papers")


def known_areas_per_author(papers: DataFrame) -> DataFrame:
    """Collect each author's known areas into a sorted ``areas`` array, omitting those with none."""
    return (
        authorship(filter_known_area(papers), "area")
        .groupBy("author")
        .agg(sort_array(collect_set("area")).alias("areas"))
    )


def area_combinations(papers: DataFrame) -> DataFrame:
    """Count authors for each distinct combination of known areas."""
    return (
        known_areas_per_author(papers)
        .groupBy(
            array_join("areas", "+").alias("areas"), size("areas").alias("n_areas")
        )
        .agg(count("*").alias("n_authors"))
    )


def area_yearly_trend(
    papers: DataFrame,
    venue_areas: DataFrame,
    first_year: int = 1950,
    last_year: int = 2024,
) -> DataFrame:
    """Build a gap-filled yearly time series per area, with running total, share and growth."""
    unknown_area = single_row_df(papers.sparkSession).select(lit(UNKNOWN).alias("area"))
    all_years = explode(sequence(lit(first_year), lit(last_year))).alias("year")
    year_spine = (
        venue_areas.select("area").union(unknown_area).select("area", all_years, lit(0))
    )
    papers_in_range = filter_conference_papers(require_labels(papers)).filter(
        col("year").between(first_year, last_year)
    )
    area_window = Window.partitionBy("area").orderBy("year")
    n_papers = col("n_papers")
    prev_n_papers = lag("n_papers").over(area_window)
    return (
        papers_in_range.select("area", "year", lit(1).alias("n_papers"))
        .union(year_spine)
        .groupBy("area", "year")
        .agg(F.sum(n_papers).alias("n_papers"))
        .select(
            "*",
            F.sum(n_papers).over(area_window).alias("running_total"),
            try_divide(
                n_papers, F.sum(n_papers).over(Window.partitionBy("year"))
            ).alias("share"),
            try_divide(n_papers - prev_n_papers, prev_n_papers).alias("growth"),
        )
    )


def publication_cube(papers: DataFrame) -> DataFrame:
    """Count papers and exact distinct authors by kind, area and decade, with all subtotals.

    A distinct count under ``cube`` would shuffle each author eight times. Instead, authors are
    shuffled once to collect their cube cells, and only the distinct sets of cells are rolled up.
    """
    cell = struct("kind", "area", "decade").alias("cell")
    paper_counts = (
        require_labels(papers)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(count("*").alias("n_papers"))
        .select(array(cell).alias("cells"), "n_papers", lit(0).alias("n_authors"))
    )
    author_counts = (
        authorship(papers, cell)
        .groupBy("author")
        .agg(sort_array(collect_set("cell")).alias("cells"))
        .groupBy("cells")
        .agg(lit(0).alias("n_papers"), count("*").alias("n_authors"))
    )
    grouping_keys = array_distinct(flatten(transform("cells", _cube_grouping_keys)))
    return (
        paper_counts.unionByName(author_counts)
        .select(inline(grouping_keys), "n_papers", "n_authors")
        .groupBy(*CUBE_DIMENSIONS)
        .agg(F.sum("n_papers").alias("n_papers"), F.sum("n_authors").alias("n_authors"))
    )


def _cube_grouping_keys(cell: Column) -> Column:
    """Return the eight grouping keys that a finest-grain cube cell rolls up into."""
    labels = (
        cell["kind"],
        coalesce(cell["area"], lit("NONE")),
        coalesce(cell["decade"].cast("string"), lit("undated")),
    )
    dimension_levels = [
        (label.alias(name), lit(ALL).alias(name))
        for name, label in zip(CUBE_DIMENSIONS, labels)
    ]
    return array(*[struct(*key) for key in product(*dimension_levels)])


def area_migration(papers: DataFrame) -> DataFrame:
    """Count authors who keep, change or leave their main area between consecutive decades."""
    author_window = Window.partitionBy("author").orderBy("decade")
    has_next_decade = (
        lead("decade").over(author_window) == col("decade").cast("long") + 10
    )
    to_area = when(has_next_decade, lead("main_area").over(author_window)).otherwise(
        "NONE"
    )
    return (
        get_main_areas(filter_has_year(papers), "decade")
        .select("decade", col("main_area").alias("from_area"), to_area.alias("to_area"))
        .groupBy("decade", "from_area", "to_area")
        .agg(count("*").alias("n_authors"))
    )


def productivity_concentration(papers: DataFrame) -> DataFrame:
    """Compute the Gini index of papers per author and the top 1% share, by area and decade."""
    group_cols = ["area", "decade"]
    counts = count_papers_per_author(
        filter_has_year(filter_known_area(papers)), *group_cols
    )
    credits = col("n_papers") * col("n_at")
    # In the sum of pairwise differences, each count is added once per smaller count
    # and subtracted once per larger count.
    gini_term = credits.cast("double") * (col("n_below") - col("n_above"))
    remaining_top_slots = greatest(ceil(col("n_total") / 100) - col("n_above"), lit(0))
    top_credits = col("n_papers") * least("n_at", remaining_top_slots)
    return (
        cumulative_histogram(counts, group_cols, "n_papers")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_at").alias("n_authors"),
            F.sum(credits).alias("n_credits"),
            (F.sum(gini_term) / F.sum("n_at") / F.sum(credits)).alias("gini"),
            (F.sum(top_credits) / F.sum(credits)).alias("top_share"),
        )
    )


def corrected_area_sizes(papers: DataFrame, area_updates: DataFrame) -> DataFrame:
    """Count papers and authors per area after applying manual corrections.

    Papers whose label was cleared are grouped under a null area. UNKNOWN is excluded.
    """
    assigned = filter_conference_papers(require_labels(papers)).withColumn(
        "assigned", col("area")
    )
    corrected = apply_area_corrections(assigned, area_updates).filter(
        null_safe_not_equal(col("area"), UNKNOWN)
    )
    area_changed = null_safe_not_equal(col("area"), col("assigned")).alias("moved")
    return (
        authorship_outer(corrected, "area", area_changed)
        .groupBy("area")
        .agg(
            count_if("is_first").alias("n_papers"),
            count_if(col("is_first") & col("moved")).alias("n_moved_in"),
            count_distinct("author").alias("n_authors"),
        )
    )
