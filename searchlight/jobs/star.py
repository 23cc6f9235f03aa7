"""Runnable jobs of the star schema: staging views, dimensions and facts.

Every job takes a session and the folder holding the raw tables and returns
a DataFrame. Jobs that store tables take a ``warehouse`` folder that later runs
can go on from; without it they write to a fresh folder under the session's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlight.jobs import ingest
from searchlight.operators.quality import run_suite
from searchlight.operators.spatial import spatial_join as join_points
from searchlight.plans import loads, marts, staging
from searchlight.plans.ingest import incremental_load as load_pending
from searchlight.session import cut_lineage, fresh_dir
from searchlight.sources import boundary
from searchlight.sources.files import force_ids, preview
from searchlight.sources.tables import RawTables
from searchlight.sources.versions import Warehouse

log = logging.getLogger(__name__)


class StarInputs:
    """Staged inputs and marts of one source folder, each built once per instance.

    ``stops`` takes the place of the folder's raw stops. Marts that the
    ``warehouse`` holds are read from there instead of being built.
    """

    def __init__(self, spark: SparkSession, source_dir: str, stops: DataFrame | None = None, warehouse: str | None = None):
        self.spark = spark
        self.raw = RawTables(spark, source_dir)
        self.stops = stops
        self.tables = Warehouse(spark, warehouse) if warehouse else None
        # All marts come from one release, also if another is published meanwhile.
        self.stored = self.tables.release()[1] if self.tables else {}
        self._memo: dict[str, object] = {}

    def _once(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    def _mart(self, name, build):
        return self._once(name, lambda: self.tables.read(name, self.stored) if name in self.stored else build())

    def stg_stop_search(self) -> DataFrame:
        return self._once("stg_stop_search", lambda: staging.stg_stop_search(
            self.raw.stop_records if self.stops is None else self.stops))

    def features(self) -> DataFrame:
        # Parsed and stored once; staging rows and polygons are cheap projections.
        return self._once("features", lambda: boundary.features(self.raw.boundary_pages))

    def area_staging(self) -> DataFrame:
        return self._once("area_staging", lambda: boundary.staged_features(self.features()))

    def stg_lsoa(self) -> DataFrame:
        return self._once("stg_lsoa", lambda: staging.stg_lsoa(self.area_staging()))

    def areas(self) -> DataFrame:
        return self._once("areas", lambda: boundary.area_polygons(self.features()))

    def stg_demographics(self) -> DataFrame:
        return self._once("stg_demographics",
                          lambda: staging.stg_demographics(loads.population_load(self.raw.population_sheet)))

    def stg_imd(self) -> DataFrame:
        return self._once("stg_imd", lambda: staging.stg_imd(loads.deprivation_load(self.raw.deprivation_sheet)))

    def stop_summary(self) -> DataFrame:
        # Dimension labels and distinct eligible points from a single scan.
        return self._once("summary", lambda: marts.stop_summary(self.stg_stop_search()))

    def dimensions(self) -> dict[str, DataFrame]:
        dims = [*marts.STOP_DIMENSIONS, "sde_dim_demo"]
        if self.stored.keys() >= set(dims):
            return {name: self._mart(name, None) for name in dims}
        return self._once("dims", lambda: marts.dimensions(self.stg_stop_search(), summary=self.stop_summary()))

    def fact_stop_search(self) -> DataFrame:
        return self._mart("fact_stop_search", lambda: marts.fact_stop_search(
            self.stg_stop_search(), self.areas(), self.dimensions(),
            points=marts.summary_points(self.stop_summary())))

    def fact_lsoa(self) -> DataFrame:
        return self._mart("fact_lsoa", lambda: marts.fact_lsoa(self.stg_lsoa()))

    def fact_demographics(self) -> DataFrame:
        return self._mart("fact_demographics", lambda: marts.fact_demographics(self.stg_demographics()))

    def fact_imd(self) -> DataFrame:
        return self._mart("fact_imd", lambda: marts.fact_imd(self.stg_imd()))

    def marts(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """The named marts, or all. Only these are prepared."""
        wanted = list(MART_ORDER if names is None else dict.fromkeys(names))
        return {name: getattr(self, name)() if name.startswith("fact_") else self.dimensions()[name]
                for name in wanted}


# --- staging ---------------------------------------------------------------

def stg_stop_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw stop records typed and renamed to twenty columns."""
    return StarInputs(spark, source_dir).stg_stop_search()


def stg_lsoa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed areas with polygon summaries, from the boundary load."""
    return StarInputs(spark, source_dir).stg_lsoa()


def stg_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area population by ethnic-group label, from the population load."""
    return StarInputs(spark, source_dir).stg_demographics()


def stg_imd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area deprivation rank and decile, from the deprivation load."""
    return StarInputs(spark, source_dir).stg_imd()


# --- dimensions --------------------------------------------------------------

def _dimension_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return marts.dimension(StarInputs(spark, source_dir).stg_stop_search(), name)
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} of the staged stops, numbered by code-point order."
    return job


forces_dim = _dimension_job("forces_dim")
legislation_dim = _dimension_job("legislation_dim")
ode_dim = _dimension_job("ode_dim")
outcome_dim = _dimension_job("outcome_dim")
search_object_dim = _dimension_job("search_object_dim")
sde_dim_ss = _dimension_job("sde_dim_ss")
sde_dim_demo = _dimension_job("sde_dim_demo")


# --- facts -------------------------------------------------------------------

def fact_stop_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per eligible stop and containing area, written as a table of its own."""
    fact = StarInputs(spark, source_dir).fact_stop_search()
    return Warehouse(spark, fresh_dir(spark, "warehouse")).replace("fact_stop_search", fact)[0]


def fact_lsoa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each area's code, name and polygon summary."""
    return StarInputs(spark, source_dir).fact_lsoa()


def fact_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area population by ethnicity id through the census crosswalk."""
    return StarInputs(spark, source_dir).fact_demographics()


def fact_imd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area deprivation rank and decile."""
    return StarInputs(spark, source_dir).fact_imd()


# --- spatial matching ----------------------------------------------------------

def _spatial(spark: SparkSession, source_dir: str, rule: str) -> DataFrame:
    inputs = StarInputs(spark, source_dir)
    stops = inputs.stg_stop_search().select("force_name", "search_date", "street_id", "lon", "lat")
    return join_points(stops, "lon", "lat", inputs.areas(), "lsoa_code", "lsoa_polygon", how="left", rule=rule)


def spatial_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged stop with each area strictly containing it (every ring a shell); unmatched stops kept."""
    return _spatial(spark, source_dir, "shells")


def spatial_join_even_odd(spark: SparkSession, source_dir: str) -> DataFrame:
    """As ``spatial_join``, with nested rings of an area cutting holes (even-odd rule)."""
    return _spatial(spark, source_dir, "even_odd")


# --- full build ------------------------------------------------------------------

MART_ORDER = [
    "forces_dim", "legislation_dim", "ode_dim", "outcome_dim", "search_object_dim", "sde_dim_ss",
    "sde_dim_demo", "fact_stop_search", "fact_demographics", "fact_imd", "fact_lsoa",
]


def publish_marts(inputs: StarInputs, tables: Warehouse) -> tuple[dict[str, int], DataFrame]:
    """Write all eleven marts, test them, and let them replace the earlier ones at the same moment.

    Dimensions and facts are rebuilt together in every run, so fact keys always
    match the dimension ids. Returns the row counts and the test results; a
    failed test is reported and doesn't hold back the marts.
    """
    built = inputs.marts()
    written = {name: tables.write(name, built[name]) for name in MART_ORDER}
    folders = {name: [folder] for name, (folder, _) in written.items()}
    checks = cut_lineage(run_suite({name: tables.read(name, folders) for name in MART_ORDER}))
    for row in checks.where("failures > 0").collect():
        log.warning("data test failed: %s", row.asDict())
    tables.publish(folders)
    return {name: count for name, (_, count) in written.items()}, checks


def star_schema_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build and write the eleven marts, run the data tests, and return each model's row count."""
    inputs, counts = StarInputs(spark, source_dir), {}
    for name in ("stg_stop_search", "stg_lsoa", "stg_demographics", "stg_imd"):
        # Staging models are published as views, marts as tables.
        view = getattr(inputs, name)()
        view.createOrReplaceTempView(name)
        counts[name] = view.count()
    marts_written, _ = publish_marts(inputs, Warehouse(spark, warehouse or fresh_dir(spark, "warehouse")))
    return spark.createDataFrame(list((counts | marts_written).items()), "model string, rows bigint")


def monthly_warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                              ledger_csv: str | None = None, force_list: str | None = None) -> DataFrame:
    """The monthly run: load pending stop batches, rebuild all marts from everything loaded so far, and test them.

    Returns ``(model, rows, failed_tests)``. The next run on the same
    ``warehouse`` goes on from this one's raw stops and ledger, and reports given
    the same folder read the marts. The report on each loaded batch and the missing
    ranges of the boundary pages are kept there as ``load_report`` and
    ``boundary_gaps``. ``ledger_csv``: see ``ingest.stop_store``. ``force_list`` is a
    landed JSON list of forces that takes the place of the stored one.
    """
    warehouse = warehouse or fresh_dir(spark, "warehouse")
    raw, tables = RawTables(spark, source_dir), Warehouse(spark, warehouse)
    store = ingest.stop_store(spark, source_dir, warehouse, ledger_csv)
    forces = force_ids(spark, force_list) if force_list else raw.forces
    loaded = load_pending(store, forces, raw.stop_batches, ingest.START_MONTH, ingest.AS_OF, ingest.ENDPOINT)
    if tables.append("load_report", loaded):
        log.info("loaded, among others: %s", [r.asDict() for r in preview(loaded, ["force", "month"]).collect()])
    gaps, missing = tables.replace("boundary_gaps", boundary.coverage_gaps(raw.boundary_pages))
    if missing:
        log.warning("areas are missing: %s", [g.asDict() for g in gaps.collect()])
    rows, checks = publish_marts(StarInputs(spark, source_dir, stops=store.read()), tables)
    counts = spark.createDataFrame(list(rows.items()), "model string, rows bigint")
    return checks.groupBy("model").agg(F.count_if(F.col("failures") > 0).alias("failed_tests")) \
        .join(F.broadcast(counts), "model").select("model", "rows", "failed_tests")
