"""Multi-table jobs: ingest, cleaning, warehouse load, SQL questions,
exploratory exports, and the full refresh that chains every stage.

Each job stores its outputs in the session workspace, replacing earlier
ones, and returns a small report DataFrame (one row per stored or exported
table). Later stages read earlier stages' stored tables, so a refresh never
recomputes upstream work and a stopped refresh can resume.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from staykit.operators import cleaning, enrichment, exploration, hypotheses, market, warehouse
from staykit.sources.raw import MissingColumnsError, missing_required, read_table, require_columns, source_version
from staykit.sources.schemas import RAW_TABLES, REQUIRED_COLUMNS
from staykit.sources.store import Workspace

logger = logging.getLogger(__name__)

# --------------------------------------------------------------- ingest


def ingest(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    """Typed copies ``raw_<table>`` of the four inputs and a report row per
    table; raises after writing the report when a required column is absent."""
    rows = []
    for name in RAW_TABLES:
        df = read_table(spark, source_dir, name)
        stored = ws.store(df, f"raw_{name}")
        rows.append((name, stored.count(), len(stored.columns), missing_required(stored, name, REQUIRED_COLUMNS[name])))
    report = ws.store(
        spark.createDataFrame(rows, "dataset string, row_count bigint, column_count bigint, missing_required array<string>"),
        "ingest_report",
    )
    missing = [(r[0], r[3]) for r in rows if r[3]]
    if missing:
        raise MissingColumnsError(missing[0][0], missing[0][1])
    return report


def raw_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the four raw inputs with declared types, check required columns
    and store typed copies."""
    return ingest(spark, source_dir, Workspace.for_source(spark, source_dir))


def _raw(spark: SparkSession, source_dir: str, ws: Workspace, name: str) -> DataFrame:
    return ws.load(f"raw_{name}") if ws.exists(f"raw_{name}") else read_table(spark, source_dir, name)


# ---------------------------------------------------------------- clean


def clean_tables(spark: SparkSession, source_dir: str, ws: Workspace, from_store: bool = False) -> DataFrame:
    read = (lambda n: _raw(spark, source_dir, ws, n)) if from_store else (lambda n: read_table(spark, source_dir, n))
    steps = {
        "listings": cleaning.clean_listings,
        "calendar": cleaning.clean_calendar,
        "reviews": cleaning.clean_reviews,
        "neighbourhoods": cleaning.clean_neighbourhoods,
    }
    rows = []
    for name, step in steps.items():
        raw = read(name)
        stored = ws.store(step(raw), f"clean_{name}")
        rows.append((name, raw.count(), stored.count()))
    return spark.createDataFrame(rows, "dataset string, rows_in bigint, rows_out bigint")


def clean_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the four raw inputs and store ``clean_<table>`` for each."""
    return clean_tables(spark, source_dir, Workspace.for_source(spark, source_dir))


def build_master(spark: SparkSession, source_dir: str, ws: Workspace) -> DataFrame:
    master = enrichment.listing_master(ws.load("clean_listings"), ws.load("clean_calendar"), ws.load("clean_reviews"), materialize=True)
    return ws.store(master, "listing_master")


# ------------------------------------------------------------ warehouse

WAREHOUSE_TABLES = (
    "listing_master", "clean_calendar", "clean_reviews", "dim_host", "dim_neighbourhood", "dim_room_type",
    "dim_date", "fact_listing", "fact_calendar_daily", "fact_reviews",
)


def load_warehouse(spark: SparkSession, ws: Workspace, build_master: Callable[[DataFrame, DataFrame], DataFrame],
                   calendar: DataFrame, reviews: DataFrame) -> DataFrame:
    """Store the ten warehouse tables from the cleaned calendar and reviews and
    the master that ``build_master`` makes of these two once they are stored, so
    they are cleaned only once; one row per table with its row count."""
    calendar = ws.store(calendar, "wh_clean_calendar")
    reviews = ws.store(reviews, "wh_clean_reviews")
    master = ws.store(build_master(calendar, reviews), "wh_listing_master")
    tables = {
        "listing_master": master,
        "clean_calendar": calendar,
        "clean_reviews": reviews,
        "dim_host": warehouse.dim_host(master),
        "dim_neighbourhood": warehouse.dim_neighbourhood(master),
        "dim_room_type": warehouse.dim_room_type(master),
        "dim_date": warehouse.dim_date(calendar),
        "fact_listing": warehouse.fact_listing(master),
        "fact_calendar_daily": warehouse.fact_calendar_daily(calendar),
        "fact_reviews": warehouse.fact_reviews(reviews),
    }
    rows = []
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        stored = df if name in ("listing_master", "clean_calendar", "clean_reviews") else ws.store(df, f"wh_{name}")
        rows.append((name, stored.count()))
    register_warehouse(ws)
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def register_warehouse(ws: Workspace) -> None:
    """Make the stored warehouse tables readable by name in SQL, as views of
    this session."""
    for name in WAREHOUSE_TABLES:
        warehouse_table(ws, name).createOrReplaceTempView(name)


def current_warehouse(spark: SparkSession, source_dir: str) -> Workspace:
    """The workspace, its warehouse built anew unless it was built from the
    source files as they are now."""
    ws = Workspace.for_source(spark, source_dir)
    built = ws.load("wh_source_version").first() if ws.exists("wh_source_version") else None
    if built is None or built["version"] != source_version(spark, source_dir):
        warehouse_build(spark, source_dir)
    return ws


#: Questions that a batch answers when it is given none.
DEFAULT_STATEMENTS = (
    """SELECT room_type, is_weekend, avg(c.price_clean) AS average_price
       FROM fact_calendar_daily c JOIN fact_listing USING (listing_id) JOIN dim_date USING (date)
       GROUP BY room_type, is_weekend""",
    "SELECT host_id, count(*) AS listings FROM fact_listing GROUP BY host_id HAVING count(*) > 1",
    "SELECT year(date) AS review_year, count(*) AS reviews FROM fact_reviews GROUP BY year(date)",
)


def run_sql(spark: SparkSession, source_dir: str, statements: Sequence[str] = DEFAULT_STATEMENTS,
            output_dir: str | None = None) -> DataFrame:
    """Run SQL statements in order over the warehouse tables and export the
    whole result of statement n as ``query_0n_output``. The first failing
    statement stops the run; earlier exports remain. One row per statement
    with its result's columns and row count.

    Exports go to ``output_dir``, where none of these names may exist yet: the
    library deletes nothing in a folder that it is given. Without one they go to
    ``sql_batch`` among the workspace's exports and replace those of an earlier
    run."""
    ws = current_warehouse(spark, source_dir)
    register_warehouse(ws)
    rows = []
    for number, statement in enumerate(statements, start=1):
        name, result = f"query_{number:02d}_output", spark.sql(statement)
        written = ws.export_csv(result, f"sql_batch/{name}", folder=output_dir and f"{output_dir.rstrip('/')}/{name}")
        rows.append((number, name, result.columns, written))
    return spark.createDataFrame(
        rows, "statement_number int, output_name string, column_names array<string>, row_count bigint"
    )


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the warehouse from the raw inputs."""
    from staykit.plans import inputs

    ws = Workspace.for_source(spark, source_dir)
    version = source_version(spark, source_dir)
    listings = inputs.clean_listings(spark, source_dir)
    report = load_warehouse(
        spark, ws, lambda calendar, reviews: enrichment.listing_master(listings, calendar, reviews, materialize=True),
        inputs.clean_calendar(spark, source_dir), inputs.clean_reviews(spark, source_dir),
    )
    ws.store(spark.createDataFrame([(version,)], "version string"), "wh_source_version")
    return report


def warehouse_table(ws: Workspace, name: str) -> DataFrame:
    return ws.load(f"wh_{name}")


# ------------------------------------------------------------ questions

QUESTIONS: tuple[tuple[str, Callable[[Workspace], DataFrame]], ...] = (
    ("room_type_supply", lambda ws: market.room_type_supply(warehouse_table(ws, "fact_listing"))),
    ("top_neighbourhood_supply", lambda ws: market.top_neighbourhood_supply(warehouse_table(ws, "fact_listing"))),
    ("top_neighbourhood_occupancy", lambda ws: market.top_neighbourhood_occupancy(warehouse_table(ws, "fact_listing"))),
    ("superhost_scores", lambda ws: market.superhost_scores(warehouse_table(ws, "fact_listing"), warehouse_table(ws, "dim_host"))),
    ("weekend_availability", lambda ws: market.weekend_availability(warehouse_table(ws, "fact_calendar_daily"), warehouse_table(ws, "dim_date"))),
    ("host_concentration", lambda ws: market.host_concentration(warehouse_table(ws, "fact_listing"), warehouse_table(ws, "dim_host"))),
    ("room_type_activity", lambda ws: market.room_type_activity(warehouse_table(ws, "fact_listing"))),
)


def run_questions(spark: SparkSession, ws: Workspace) -> DataFrame:
    """Run the seven questions in order over the stored warehouse, export
    result n as ``query_0n_output``; the first failure stops the run."""
    rows = []
    for number, (_, question) in enumerate(QUESTIONS, start=1):
        name = f"query_{number:02d}_output"
        rows.append((number, name, ws.export_csv(question(ws), name, single_file=True)))
    return spark.createDataFrame(rows, "query_number int, output_name string, row_count bigint")


def sql_analysis_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven warehouse questions over the stored warehouse (built first
    when absent or out of date), each exported as a numbered output."""
    return run_questions(spark, current_warehouse(spark, source_dir))


# ---------------------------------------------------------- exploratory

EDA_EXPORTS: tuple[tuple[str, tuple[str, ...], Callable], ...] = (
    ("listing_supply_by_room_type", ("room_type", "id", "availability_365", "number_of_reviews"),
     lambda s, m, c: exploration.eda_room_type_supply(m)),
    ("availability_by_room_type", ("room_type", "id", "availability_365"),
     lambda s, m, c: exploration.eda_room_type_availability(m)),
    ("top_neighbourhoods_by_listing_count", ("neighbourhood_cleansed", "id", "availability_365", "number_of_reviews", "review_scores_rating"),
     lambda s, m, c: exploration.eda_top_neighbourhoods(m)),
    ("rating_distribution", ("review_scores_rating",), lambda s, m, c: exploration.rating_histogram(s, m)),
    ("reviews_by_room_type", ("room_type", "id", "number_of_reviews", "reviews_per_month"),
     lambda s, m, c: exploration.eda_room_type_reviews(m)),
    ("monthly_availability_rate", (), lambda s, m, c: exploration.monthly_availability(c)),
    ("top_hosts_by_listing_count", ("host_id", "host_name", "id", "availability_365", "number_of_reviews"),
     lambda s, m, c: exploration.eda_top_hosts(m)),
)


def export_summaries(spark: SparkSession, ws: Workspace, master: DataFrame, calendar: DataFrame) -> DataFrame:
    rows = []
    for name, needed, build in EDA_EXPORTS:
        have = master.columns if name != "monthly_availability_rate" else calendar.columns
        need = needed if name != "monthly_availability_rate" else ("date", "available_bool")
        if not set(need) <= set(have):
            continue
        rows.append((name, ws.export_csv(build(spark, master, calendar), name, single_file=True)))
    return spark.createDataFrame(rows, "output_name string, row_count bigint")


def eda_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and export the seven exploratory summaries."""
    from staykit.plans import inputs

    ws = Workspace.for_source(spark, source_dir)
    master = ws.store(inputs.listing_master(spark, source_dir), "eda_listing_master")
    return export_summaries(spark, ws, master, inputs.clean_calendar(spark, source_dir))


# -------------------------------------------------------------- refresh

STAGES = (
    "raw_ingest", "data_quality_profile", "clean_stage", "listing_master_build", "warehouse_build",
    "sql_analysis_run", "eda_run", "hypothesis_tests", "listing_segmentation", "segment_labelling",
    "review_text_analysis", "market_headlines",
)


#: What each stage leaves in the workspace: stored tables and exports.
STAGE_OUTPUTS: dict[str, tuple[tuple[str, ...], tuple[str, ...]]] = {
    "raw_ingest": (tuple(f"raw_{name}" for name in RAW_TABLES), ()),
    "data_quality_profile": (("data_quality_report",), ()),
    "clean_stage": (tuple(f"clean_{name}" for name in RAW_TABLES), ()),
    "listing_master_build": (("listing_master",), ()),
    "warehouse_build": (tuple(f"wh_{name}" for name in WAREHOUSE_TABLES), ()),
    "sql_analysis_run": ((), tuple(f"query_{number:02d}_output" for number in range(1, len(QUESTIONS) + 1))),
    "hypothesis_tests": (("statistical_tests_summary",), ()),
    "listing_segmentation": (("listing_segments", "segment_centroids"), ()),
    "segment_labelling": (("listing_segments_labelled", "segment_profiles_labelled"), ()),
    "review_text_analysis": (("review_corpus", "review_sentiment", "listing_sentiment"), ("top_review_terms",)),
    "market_headlines": (("market_headlines",), ()),
}


def outputs_complete(ws: Workspace, stage: str) -> bool:
    """Whether everything the stage stores is still there."""
    tables, exports = STAGE_OUTPUTS.get(stage, ((), ()))
    return all(ws.exists(name) for name in tables) and all(ws.exported(name) for name in exports)


def _stage_runner(spark: SparkSession, source_dir: str, ws: Workspace) -> dict[str, Callable[[], object]]:
    from staykit.operators import review_text, segmentation
    from staykit.plans import profiles

    def segment() -> None:
        segmented, info = segmentation.listing_segmentation(ws.load("listing_master"))
        ws.store(segmented, "listing_segments")
        centres = spark.createDataFrame(
            [(j, c, json.dumps({k: v for k, v in info.items() if k != "centres"})) for j, c in enumerate(info["centres"])],
            "segment_id int, centroid array<double>, parameters string",
        )
        ws.store(centres, "segment_centroids")

    def label() -> None:
        segmented = ws.load("listing_segments")
        ws.store(segmentation.labelled_listing_segments(segmented), "listing_segments_labelled")
        ws.store(segmentation.labelled_segment_profiles(segmentation.segment_profiles(segmented)), "segment_profiles_labelled")

    def text() -> None:
        reviews = require_columns(ws.load("raw_reviews"), "reviews", ["listing_id", "id", "date", "comments"])
        corpus = ws.store(review_text.review_corpus(reviews), "review_corpus")
        scored = ws.store(review_text.review_sentiment(corpus), "review_sentiment")
        per = ws.store(review_text.listing_sentiment(scored, ws.load("listing_master")), "listing_sentiment")
        ws.export_csv(review_text.sentiment_summary(scored), "review_sentiment_summary", single_file=True)
        ws.export_csv(per, "listing_sentiment")
        ws.export_csv(review_text.neighbourhood_sentiment(per), "sentiment_by_neighbourhood", single_file=True)
        ws.export_csv(review_text.room_type_sentiment(per), "sentiment_by_room_type", single_file=True)
        ws.export_csv(review_text.top_review_terms(corpus), "top_review_terms", single_file=True)

    def headlines() -> None:
        ws.store(market.market_headlines(warehouse_table(ws, "fact_listing"), warehouse_table(ws, "dim_host")), "market_headlines")

    return {
        "raw_ingest": lambda: ingest(spark, source_dir, ws),
        "data_quality_profile": lambda: ws.store(profiles.profile_tables(spark, source_dir), "data_quality_report"),
        "clean_stage": lambda: clean_tables(spark, source_dir, ws, from_store=True),
        "listing_master_build": lambda: build_master(spark, source_dir, ws),
        "warehouse_build": lambda: load_warehouse(spark, ws, lambda *_: ws.load("listing_master"), ws.load("clean_calendar"), ws.load("clean_reviews")),
        "sql_analysis_run": lambda: run_questions(spark, ws),
        "eda_run": lambda: export_summaries(spark, ws, ws.load("listing_master"), ws.load("clean_calendar")),
        "hypothesis_tests": lambda: ws.store(
            hypotheses.hypothesis_summary(spark, ws.load("listing_master"), ws.load("clean_calendar")), "statistical_tests_summary"
        ),
        "listing_segmentation": segment,
        "segment_labelling": label,
        "review_text_analysis": text,
        "market_headlines": headlines,
    }


def refresh(spark: SparkSession, source_dir: str, resume: bool = True, stages: dict[str, Callable] | None = None,
            complete: Callable[[Workspace, str], bool] = outputs_complete) -> DataFrame:
    """Run every stage in order and stop at the first failure. Progress is
    stored after each stage, with the reason of a failure; with ``resume`` a
    run that follows a stop skips the stages that completed and starts at the
    first one that failed, didn't finish or whose outputs are no longer
    ``complete``, unless the source files have changed since. After a complete run the next run starts from the beginning."""
    ws = Workspace.for_source(spark, source_dir)
    runners = stages or _stage_runner(spark, source_dir, ws)
    done: set[str] = set()
    version = source_version(spark, source_dir)
    messages: dict[str, str] = {}
    if resume and ws.exists("refresh_progress"):
        stored = ws.load("refresh_progress")
        previous = {
            r["stage"]: r["status"] for r in stored.collect() if r.asDict().get("source_version") == version
        }
        if not all(previous.get(s) == "succeeded" for s in STAGES):
            for s in STAGES:
                if previous.get(s) != "succeeded" or not complete(ws, s):
                    break
                done.add(s)
    status = {s: ("succeeded" if s in done else "not run") for s in STAGES}

    def save() -> DataFrame:
        rows = [(i, s, status[s], messages.get(s), version) for i, s in enumerate(STAGES, start=1)]
        schema = "stage_order int, stage string, status string, message string, source_version string"
        return ws.store(spark.createDataFrame(rows, schema), "refresh_progress").select("stage_order", "stage", "status")

    for stage in STAGES:
        if stage in done:
            continue
        try:
            runners[stage]()
        except Exception as failure:
            logger.exception("stage %s failed", stage)
            messages[stage] = str(failure)
            status[stage] = "failed"
            break
        status[stage] = "succeeded"
        save()
    return save().orderBy("stage_order")


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stage from raw inputs to headline metrics, resumable."""
    return refresh(spark, source_dir)

