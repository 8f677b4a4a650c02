"""Two small predictive jobs built from grouped aggregates.

build_year_imputation
    Layered medians, most specific first: the same system's valid years in its
    list; else the list's median age (edition year minus build year) for the
    processor generation; else the list's median age.  Medians are
    ``percentile_approx`` sketches, so a hot key costs a fixed-size summary.

list_exit_prediction
    Smoothed exit rates per (list, feature bucket), learned only from earlier
    editions: an example in edition position k is scored with its list's
    examples of positions up to ``k - gap`` (default 2), whose labels come from
    files before its own.  Features: the Rmax decile within the file (small
    systems drop off first) and whether the system was in the previous file.
    Cumulative counts come from windows over per-(list, bucket, position)
    aggregates, never over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankline.functions.text import build_year as build_year_expr
from rankline.functions.text import decimal_value, trim_u
from rankline.operators.base import has, keyed
from rankline.operators.counts import kept_records
from rankline.session import checkpoint_dir
from rankline.sources.tables import ListData, load_list_data


def _year_rows(data: ListData) -> DataFrame:
    rows = keyed(data).select(
        "file_id", "record_no", "list_name", "server_key", "roles",
        (F.col("edition") / 100).cast("int").alias("edition_year"),
        F.when(has("year"), build_year_expr("year")).alias("build_year"),
        F.coalesce(F.lower(trim_u("processor_generation")), F.lit("")).alias("generation"))
    return rows.dropDuplicates(["file_id", "record_no"])


def year_model(train: DataFrame) -> dict[str, DataFrame]:
    """Median tables learned from rows with a build year."""
    age = F.col("edition_year") - F.col("build_year")
    by_system = (train.where(F.col("server_key") != "nan").groupBy("list_name", "server_key")
                 .agg(F.percentile_approx("build_year", 0.5, 1000).alias("system_year")))
    by_generation = (train.groupBy("list_name", "generation")
                     .agg(F.percentile_approx(age, 0.5, 1000).alias("generation_age")))
    by_list = train.groupBy("list_name").agg(F.percentile_approx(age, 0.5, 1000).alias("list_age"))
    return {"system": by_system, "generation": by_generation, "list": by_list}


def predict_years(model: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """Predicted build year of every target row, most specific layer first."""
    joined = (targets.join(model["system"], ["list_name", "server_key"], "left")
              .join(model["generation"], ["list_name", "generation"], "left")
              .join(model["list"], "list_name", "left"))
    year = F.coalesce(F.col("system_year"), F.col("edition_year") - F.col("generation_age"),
                      F.col("edition_year") - F.col("list_age"), F.col("edition_year"))
    return joined.select("file_id", "record_no", year.cast("int").alias("predicted_year"))


def build_year_imputation(data: ListData) -> DataFrame:
    """A predicted build year for every record of a file with a year column whose year is invalid.

    The keyed rows feed both the model and the targets, so they are written
    once to the checkpoint folder instead of being derived twice.
    """
    checkpoint_dir(data.rows.sparkSession)
    rows = _year_rows(data).checkpoint()
    model = year_model(rows.where(F.col("build_year").isNotNull()))
    targets = rows.where(has("year") & F.col("build_year").isNull())
    return predict_years(model, targets)


def exit_examples(data: ListData) -> DataFrame:
    """First records of files that have a next file, with a feature bucket and the exit label.

    The bucket is the record's Rmax decile within its file (deciles from a
    per-file quantile sketch, so no file is sorted in one task) and whether the
    system was in the previous file of its list.
    """
    kept = kept_records(data, ["rmax"]).join(data.files.select("file_id", "edition_seq", "next_file_id"), "file_id")
    feats = kept.select("file_id", "list_name", "server_key", "edition_seq", "next_file_id",
                        decimal_value(F.regexp_replace("rmax", ",", "")).alias("rmax_value"))
    cuts = feats.groupBy("file_id").agg(
        F.percentile_approx("rmax_value", [i / 10 for i in range(1, 10)], 1000).alias("cuts"))
    keys = kept.select("list_name", "server_key", "edition_seq")
    prev = keys.select("list_name", "server_key", (F.col("edition_seq") + 1).alias("edition_seq"),
                       F.lit(1).alias("was_present"))
    nxt = keys.select("list_name", "server_key", (F.col("edition_seq") - 1).alias("edition_seq"),
                      F.lit(0).alias("label_stay"))
    out = (feats.where(F.col("next_file_id").isNotNull()).join(cuts, "file_id", "left")
           .join(prev, ["list_name", "server_key", "edition_seq"], "left")
           .join(nxt, ["list_name", "server_key", "edition_seq"], "left"))
    band = F.when(F.col("rmax_value").isNull() | F.col("cuts").isNull(), F.lit(-1)).otherwise(
        F.size(F.filter("cuts", lambda c: c < F.col("rmax_value"))))
    return out.select("file_id", "list_name", "server_key", "edition_seq",
                      F.concat_ws(":", band.cast("string"), F.coalesce("was_present", F.lit(0)).cast("string"))
                      .alias("bucket"),
                      F.when(F.col("label_stay").isNull(), 1).otherwise(0).alias("label"))


def score_exits(examples: DataFrame, gap: int = 2, prior: float = 5.0) -> DataFrame:
    """p_exit per example from exit rates of its list's examples at least ``gap`` positions earlier.

    Rates are smoothed toward the list's earlier overall exit rate with weight
    ``prior``; with no earlier examples the score is 0.5.
    """
    per = examples.groupBy("list_name", "bucket", "edition_seq").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("exits"))
    whole = examples.groupBy("list_name", "edition_seq").agg(
        F.count(F.lit(1)).alias("n_all"), F.sum("label").alias("exits_all"))
    wb = Window.partitionBy("list_name", "bucket").orderBy("edition_seq").rangeBetween(Window.unboundedPreceding, -gap)
    wl = Window.partitionBy("list_name").orderBy("edition_seq").rangeBetween(Window.unboundedPreceding, -gap)
    rates_b = per.select("list_name", "bucket", "edition_seq",
                         F.coalesce(F.sum("n").over(wb), F.lit(0)).alias("nb"),
                         F.coalesce(F.sum("exits").over(wb), F.lit(0)).alias("eb"))
    rates_l = whole.select("list_name", "edition_seq",
                           F.coalesce(F.sum("n_all").over(wl), F.lit(0)).alias("nl"),
                           F.coalesce(F.sum("exits_all").over(wl), F.lit(0)).alias("el"))
    base = (F.col("el") + 1) / (F.col("nl") + 2)
    p = (F.col("eb") + F.lit(prior) * base) / (F.col("nb") + F.lit(prior))
    return (examples.join(rates_b, ["list_name", "bucket", "edition_seq"])
            .join(rates_l, ["list_name", "edition_seq"])
            .select("file_id", "server_key", p.cast("double").alias("p_exit"), "label", "list_name", "edition_seq"))


def list_exit_prediction(data: ListData, gap: int = 2) -> DataFrame:
    """Exit probability of every system in every file that has a next file.

    The examples feed three aggregates and the final join, so they are written
    once to the checkpoint folder.
    """
    checkpoint_dir(data.rows.sparkSession)
    return score_exits(exit_examples(data).checkpoint(), gap).select("file_id", "server_key", "p_exit")


def build_year_imputation_at(spark, base_dir: str) -> DataFrame:
    return build_year_imputation(load_list_data(spark, base_dir))


def list_exit_prediction_at(spark, base_dir: str) -> DataFrame:
    return list_exit_prediction(load_list_data(spark, base_dir))
