"""Report load failures and their downstream impact from job definitions, logs and lineage.

Covers the wider warehouse's truncate-then-copy jobs, as recorded in `load_jobs` and `load_log`.
Log rows may be duplicated or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_min,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    explode,
    extract,
    levenshtein,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from starcheck.functions.json_text import object_keys
from starcheck.functions.measures import coalesce_zero
from starcheck.model import step_has_status
from starcheck.operators import graph
from starcheck.operators.names import check_name_contract
from starcheck.operators.ranking import with_next_event_time
from starcheck.operators.skew import lookup_join
from starcheck.runtime import checkpoint
from starcheck.sources.step_log import SUCCEEDED
from starcheck.sources.tables import scan_table, scan_tables


def procedure_argument_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs whose argument names do not match their truncate procedure's signature."""
    return argument_findings(
        *scan_tables(spark, data_dir, "load_jobs", "procedure_params")
    )


def argument_fix_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest unused procedure parameter for each unknown argument.

    `distance` is the case-insensitive Levenshtein distance. Optional parameters are only suggested
    within two edits, and required ones win ties. An argument with no suggestion should be removed.
    """
    calls = _resolve_job_calls(
        *scan_tables(spark, data_dir, "load_jobs", "procedure_params")
    )
    declared_params = concat("required", "optional")

    def score_candidate(name: Column) -> Column:
        distance = levenshtein(lower("param"), lower(name)).alias("distance")
        is_optional = array_contains("optional", name)
        return when(
            ~is_optional | (distance <= 2),
            struct(distance, is_optional, name.alias("name")),
        )

    best_match = array_min(
        transform(array_except(declared_params, "supplied"), score_candidate)
    )
    return calls.withColumn(
        "param", explode(array_except("supplied", declared_params))
    ).select(
        "job_id",
        "target_table",
        "param",
        best_match["name"].alias("suggested_param"),
        best_match["distance"].alias("distance"),
    )


def copies_without_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that copied rows into their target table without a successful truncate."""
    log, jobs = scan_tables(spark, data_dir, "load_log", "load_jobs")
    copy_succeeded = step_has_status("Copy", SUCCEEDED)
    row_count = regexp_extract("message", r"\A([0-9]{1,18}) rows\z", 1).try_cast(
        "bigint"
    )
    runs = log.groupBy("run_id").agg(
        F.max(when(copy_succeeded, col("job_id"))).alias("job_id"),
        F.max(when(copy_succeeded, col("logged_at"))).alias("copied_at"),
        F.max(when(col("step") == "Truncate", col("status"))).alias("truncate_status"),
        F.max(when(copy_succeeded, row_count)).alias("copied_rows"),
    )
    truncate_succeeded = col("truncate_status").eqNullSafe(SUCCEEDED)
    untruncated_runs = checkpoint(
        runs.filter(col("copied_at").isNotNull() & ~truncate_succeeded)
    )
    return _with_target_table(untruncated_runs, jobs).select(
        "run_id",
        "job_id",
        "target_table",
        "copied_at",
        "truncate_status",
        "copied_rows",
    )


def accumulated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current snapshot count and oldest load time for each job's target table."""
    return loads_since_truncate(*scan_tables(spark, data_dir, "load_log", "load_jobs"))


def pile_up_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past or ongoing interval in which a job's target contained multiple loads.

    A later truncate fixes the table, but not the reports generated from it during the interval.
    `cleared_at` is null for ongoing intervals.
    """
    log, jobs = scan_tables(spark, data_dir, "load_log", "load_jobs")
    truncate_succeeded = step_has_status("Truncate", SUCCEEDED)
    events = (
        log.filter(truncate_succeeded | step_has_status("Copy", SUCCEEDED))
        .groupBy("job_id", "logged_at", truncate_succeeded.alias("emptied"))
        .agg(count_distinct("run_id").alias("runs"))
    )
    intervals = checkpoint(
        with_next_event_time(
            checkpoint(events), "job_id", "logged_at", col("emptied"), "cleared_at"
        )
        .groupBy("job_id", "cleared_at")
        .agg(
            F.min("logged_at").alias("first_copy_at"),
            F.max("logged_at").alias("last_copy_at"),
            F.sum("runs").alias("loads_held"),
        )
        .filter("loads_held >= 2")
    )
    return _with_target_table(intervals, jobs).select(
        "job_id",
        "target_table",
        "first_copy_at",
        "last_copy_at",
        "cleared_at",
        "loads_held",
    )


def lineage_upstream_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's upstream tables with hop counts, which give the order to check them in."""
    edges = checkpoint(table_lineage_edges(scan_table(spark, data_dir, "load_jobs")))
    derived_tables = edges.select(
        col("target").alias("source"), lit(True).alias("is_fed")
    ).distinct()
    return lookup_join(
        graph.shortest_paths(edges), derived_tables, "source", "left"
    ).select(
        col("target").alias("table_name"),
        col("source").alias("upstream_table"),
        "hops",
        col("is_fed").isNull().alias("is_origin"),
    )


def accumulation_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that accumulated loads may have inflated, with the nearest originating table."""
    log, jobs = scan_tables(spark, data_dir, "load_log", "load_jobs")
    accumulating_jobs = loads_since_truncate(log, jobs).filter("accumulated")
    origins = accumulating_jobs.select(col("target_table").alias("origin")).dropna()
    nearest_origin = F.min(struct("hops", "origin"))
    return (
        graph.find_reachable(origins, table_lineage_edges(jobs))
        .groupBy(col("target").alias("table_name"))
        .agg(
            nearest_origin["origin"].alias("nearest_cause"),
            nearest_origin["hops"].alias("hops"),
            count("*").alias("cause_cnt"),
        )
    )


def rebuild_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tables into topological levels for rebuilding and flag those blocked by cycles."""
    jobs = scan_table(spark, data_dir, "load_jobs")
    table_names = jobs.select("target_table").union(
        jobs.select(explode("source_tables"))
    )
    levels = graph.topological_levels(
        table_names.toDF("node").dropna(), table_lineage_edges(jobs)
    )
    return levels.withColumnRenamed("node", "table_name")


def table_freshness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each target table as 'left_empty', 'never_loaded', 'outdated' or 'current'.

    A table is outdated if any direct or transitive source was loaded after it; `newer_source` is
    the most recently loaded one. `idle_days` runs from the last load to the latest log entry.
    """
    log, jobs = scan_tables(spark, data_dir, "load_log", "load_jobs")
    loaded_at = col("loaded_at")
    truncated_at = col("emptied_at")
    job_timestamps = log.groupBy("job_id").agg(
        F.max(when(step_has_status("Copy", SUCCEEDED), col("logged_at"))).alias(
            "loaded_at"
        ),
        F.max(when(step_has_status("Truncate", SUCCEEDED), col("logged_at"))).alias(
            "emptied_at"
        ),
    )
    tables = checkpoint(
        jobs.filter("target_table IS NOT NULL")
        .join(job_timestamps, "job_id", "left")
        .groupBy(col("target_table").alias("target"))
        .agg(
            F.max(loaded_at).alias("loaded_at"), F.max(truncated_at).alias("emptied_at")
        )
        .withColumn("age", log.agg(F.max("logged_at")).scalar() - loaded_at)
    )
    load_ages = tables.filter(loaded_at.isNotNull()).select(
        "target", struct("age", col("target").alias("name")).alias("newest")
    )
    latest_in_lineage = graph.propagate_min(
        load_ages, table_lineage_edges(jobs), "newest", col("newest")
    )
    newer_source = when(col("newest.age") < col("age"), col("newest.name"))
    state = (
        when(
            (truncated_at > loaded_at)
            | (truncated_at.isNotNull() & loaded_at.isNull()),
            "left_empty",
        )
        .when(loaded_at.isNull(), "never_loaded")
        .when(newer_source.isNotNull(), "outdated")
        .otherwise("current")
    )
    return tables.join(latest_in_lineage, "target", "left").select(
        col("target").alias("table_name"),
        state.alias("state"),
        loaded_at,
        extract(lit("DAY"), "age").cast("bigint").alias("idle_days"),
        newer_source.alias("newer_source"),
    )


def table_lineage_edges(jobs: DataFrame) -> DataFrame:
    """Return the distinct (source, target) edges defined by the jobs, excluding self-loops."""
    edges = jobs.select(explode("source_tables"), "target_table").toDF(
        "source", "target"
    )
    return edges.filter(col("source") != col("target")).distinct()


def loads_since_truncate(log: DataFrame, jobs: DataFrame) -> DataFrame:
    """Count each job's successful copies since its last successful truncate.

    Jobs with two or more are flagged as `accumulated`.
    """
    last_truncates = (
        log.filter(step_has_status("Truncate", SUCCEEDED))
        .groupBy("job_id")
        .agg(F.max("logged_at").alias("last_truncate_at"))
    )
    last_truncates = checkpoint(last_truncates)
    copy_events = log.filter(step_has_status("Copy", SUCCEEDED)).select(
        "job_id", "run_id", "logged_at"
    )
    load_counts = (
        lookup_join(copy_events, last_truncates, "job_id", "left")
        .filter("last_truncate_at IS NULL OR logged_at >= last_truncate_at")
        .groupBy("job_id")
        .agg(
            count_distinct("run_id").alias("held"),
            F.min("logged_at").alias("oldest_held_at"),
        )
    )
    return (
        jobs.join(last_truncates, "job_id", "left")
        .join(load_counts, "job_id", "left")
        .select(
            "job_id",
            "target_table",
            "last_truncate_at",
            coalesce_zero("held").alias("loads_held"),
            "oldest_held_at",
            (coalesce_zero("held") >= 2).alias("accumulated"),
        )
    )


def argument_findings(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return (job_id, target_table, param, problem) for each binding error in a job's call."""
    supplied = col("supplied")
    required = col("required")
    return check_name_contract(
        _resolve_job_calls(jobs, catalog),
        keep=["job_id", "target_table"],
        supplied=supplied,
        required=required,
        optional=col("optional"),
        unusable=when(required.isNull(), "no_procedure").when(
            supplied.isNull(), "unreadable"
        ),
    ).withColumnRenamed("name", "param")


def _resolve_job_calls(jobs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each job with its `supplied`, `required` and `optional` parameter names."""
    param_name = regexp_replace("param_name", "^@", "")
    has_default = col("has_default_value")
    # The collected arrays are bounded: databases limit a procedure to a few thousand parameters.
    signatures = catalog.groupBy("proc_name").agg(
        collect_set(when(~has_default, param_name)).alias("required"),
        collect_set(when(has_default, param_name)).alias("optional"),
    )
    calls = lookup_join(jobs.drop("source_tables"), signatures, "proc_name", "left")
    return calls.withColumn("supplied", object_keys(coalesce("proc_args", lit("{}"))))


def _with_target_table(df: DataFrame, jobs: DataFrame) -> DataFrame:
    return lookup_join(df, jobs.select("job_id", "target_table"), "job_id", "left")
