"""Per-record labels and filters: one output row per record, replays counted once.

Labels are computed on the rows first and only the narrow result is
deduplicated on (file_id, record_no), so the replay shuffle moves a few short
columns instead of whole records.  Role presence is a property of the file
(``roles``), never of a cell: a file without the technology column falls back to
the generation rule even when a technology cell is merely empty elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankline.functions import classify, rules
from rankline.functions.text import build_year as build_year_expr
from rankline.functions.text import is_missing, matches, pattern
from rankline.operators.base import has, with_server_key
from rankline.sources.roles import ROLES
from rankline.sources.tables import ListData, load_list_data

ANY_MENTION_ROLES = ("processor", "processor_technology", "processor_generation", "computer", "name",
                     "system_id", "accelerator", "manufacturer")
GPU_MENTION_ROLES = ("processor", "processor_generation", "computer", "name", "system_id", "accelerator")


def _per_record(df: DataFrame, *cols) -> DataFrame:
    return df.select("file_id", "record_no", *cols).distinct()  # replayed records have equal cells


def cpu_text() -> Column:
    """The CPU text of a row, chosen per file: technology, else generation, else processor."""
    return (F.when(has("processor_technology"), F.col("processor_technology"))
            .when(has("processor_generation"), F.col("processor_generation"))
            .when(has("processor"), F.col("processor")))


def accelerator_vendor_col() -> Column:
    return classify.accelerator_vendor("accelerator")


def _bit(role: str) -> int:
    return 1 << ROLES.index(role)


def role_mask(roles: Column | str = "roles") -> Column:
    """A file's roles as a bit mask: bit i is set when the file has ``ROLES[i]``."""
    arr = F.col(roles) if isinstance(roles, str) else roles
    out = F.lit(0).cast("long")
    for r in ROLES:
        out = out + F.when(F.array_contains(arr, r), F.lit(_bit(r)).cast("long")).otherwise(F.lit(0).cast("long"))
    return out


def hit_mask(roles: tuple[str, ...], regex: str) -> Column:
    """Per row, a bit for each role in ``roles`` whose cell is not missing and matches ``regex``.

    Never null, so the optimizer infers no extra filter that would evaluate
    the patterns a second time.
    """
    out = F.lit(0).cast("long")
    for r in roles:
        out = out + F.when(matches(r, regex), F.lit(_bit(r)).cast("long")).otherwise(F.lit(0).cast("long"))
    return out


def mention_entries(data: ListData, roles: tuple[str, ...], regex: str) -> DataFrame:
    """Entries whose present cells among ``roles`` match ``regex``, with ``_hits`` (bit mask).

    The patterns run once per row, before the join; the join then only ANDs
    the row's hit mask with its file's role mask, an expression the optimizer
    cannot split and re-evaluate on either side.
    """
    rows = data.rows.withColumn("_hits", hit_mask(roles, regex))
    files = data.files.withColumn("_role_mask", role_mask())
    joined = rows.join(files, "file_id").withColumn("_hits", F.col("_hits").bitwiseAND(F.col("_role_mask")))
    return joined.where(F.col("_hits") != 0).drop("_role_mask")


def hit_roles(roles: tuple[str, ...]) -> Column:
    """The roles (in the given order) whose bit is set in ``_hits``."""
    return F.array_compact(F.array(*[F.when(F.col("_hits").bitwiseAND(F.lit(_bit(r))) != 0, F.lit(r))
                                     for r in roles]))


def gpu_mention_entries(data: ListData) -> DataFrame:
    """Entries that carry an AMD accelerator by their accelerator, system or processor cells."""
    return mention_entries(data, GPU_MENTION_ROLES, rules.AMD_GPU)


def gpu_records(data: ListData) -> DataFrame:
    """(file_id, server_key, record_no, year) of the entries that carry an AMD accelerator."""
    if data.gpu_records is not None:
        return data.gpu_records
    return with_server_key(gpu_mention_entries(data)).select("file_id", "server_key", "record_no", "year")


def cpu_technology_condition() -> Column:
    """AMD by processor technology; by the generation rule in files without technology."""
    tech = F.coalesce(F.col("processor_technology").rlike(pattern(rules.AMD_ANY)) &
                      ~is_missing("processor_technology"), F.lit(False))
    gen = F.coalesce(F.col("processor_generation").rlike(pattern(rules.AMD_WORD)), F.lit(False))
    return F.when(has("processor_technology"), tech).otherwise(gen)


def build_year(data: ListData) -> DataFrame:
    """Every record's build year as a nullable integer, with a validity flag."""
    y = build_year_expr("year")
    return _per_record(data.entries(), y.alias("build_year"), y.isNotNull().alias("valid"))


def accelerator_vendor(data: ListData) -> DataFrame:
    """Accelerator vendor and GPU-market vendor of records in files with an accelerator column."""
    v = accelerator_vendor_col()
    return _per_record(data.entries().where(has("accelerator")),
                       v.alias("accelerator_vendor"), classify.gpu_vendor(v).alias("gpu_vendor"))


def cpu_vendor(data: ListData) -> DataFrame:
    """Processor vendor of every record from its file's CPU text."""
    return _per_record(data.entries(), classify.cpu_vendor(cpu_text()).alias("cpu_vendor"))


def manufacturer_group(data: ListData) -> DataFrame:
    """Manufacturer group of every record; missing or absent is Unknown."""
    return _per_record(data.entries(), classify.manufacturer_group("manufacturer").alias("manufacturer_group"))


def interconnect_group(data: ListData) -> DataFrame:
    """Normalised interconnect family of records in files with that column."""
    return _per_record(data.entries().where(has("interconnect_family")),
                       classify.interconnect_group("interconnect_family").alias("interconnect_group"))


def accelerator_model_labels(data: ListData) -> DataFrame:
    """Model family (and older NVIDIA detail) of NVIDIA, AMD and Intel accelerators."""
    v = accelerator_vendor_col()
    fam = classify.model_family(v, "accelerator")
    labelled = (data.entries().where(has("accelerator"))
                .select("file_id", "record_no", v.alias("vendor"), fam.alias("family"), "accelerator")
                .where(F.col("vendor").isin("NVIDIA", "AMD", "Intel"))
                .withColumn("detail", classify.model_detail("family", "accelerator")))
    return _per_record(labelled, "vendor", "family", "detail")


def filter_cpu_technology(data: ListData) -> DataFrame:
    """Records whose processor technology names AMD (generation rule without that column)."""
    return _per_record(data.entries().where(cpu_technology_condition()),
                       "processor_technology", "processor_generation")


def filter_accelerator(data: ListData) -> DataFrame:
    """Records whose accelerator vendor is AMD."""
    return _per_record(data.entries().where(has("accelerator") & (accelerator_vendor_col() == "AMD")),
                       "accelerator")


def filter_any_mention(data: ListData) -> DataFrame:
    """Records mentioning AMD in any processor, system, accelerator or manufacturer cell."""
    return _per_record(mention_entries(data, ANY_MENTION_ROLES, rules.AMD_ANY),
                       hit_roles(ANY_MENTION_ROLES).alias("matched"))


def filter_gpu_mention(data: ListData) -> DataFrame:
    """Records carrying an AMD accelerator by accelerator, system or processor cells."""
    return _per_record(gpu_mention_entries(data), hit_roles(GPU_MENTION_ROLES).alias("matched"))


def build_year_at(spark, base_dir: str) -> DataFrame:
    return build_year(load_list_data(spark, base_dir))


def accelerator_vendor_at(spark, base_dir: str) -> DataFrame:
    return accelerator_vendor(load_list_data(spark, base_dir))


def cpu_vendor_at(spark, base_dir: str) -> DataFrame:
    return cpu_vendor(load_list_data(spark, base_dir))


def manufacturer_group_at(spark, base_dir: str) -> DataFrame:
    return manufacturer_group(load_list_data(spark, base_dir))


def interconnect_group_at(spark, base_dir: str) -> DataFrame:
    return interconnect_group(load_list_data(spark, base_dir))


def accelerator_model_labels_at(spark, base_dir: str) -> DataFrame:
    return accelerator_model_labels(load_list_data(spark, base_dir))


def filter_cpu_technology_at(spark, base_dir: str) -> DataFrame:
    return filter_cpu_technology(load_list_data(spark, base_dir))


def filter_accelerator_at(spark, base_dir: str) -> DataFrame:
    return filter_accelerator(load_list_data(spark, base_dir))


def filter_any_mention_at(spark, base_dir: str) -> DataFrame:
    return filter_any_mention(load_list_data(spark, base_dir))


def filter_gpu_mention_at(spark, base_dir: str) -> DataFrame:
    return filter_gpu_mention(load_list_data(spark, base_dir))
