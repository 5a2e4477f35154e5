"""Table-writing jobs: landing-folder loads, reference loads, the full warehouse refresh and exports."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeflow.operators.arrivals import MONTH_PARTITION, append_new_listing_keys, partitions_for, read_stored, scrape_months, stored_key_schema
from lodgeflow.plans import analyses, layers, marts, raw, star
from lodgeflow.schemas import (
    AREA_CODE_COLUMNS,
    CENSUS_COUNT_COLUMNS,
    CENSUS_KEY,
    CENSUS_MEDIAN_COLUMNS,
    LISTING_COLUMNS,
    LISTING_KEY,
    SUBURB_COLUMNS,
    listing_text_schema,
)
from lodgeflow.sources import files
from lodgeflow.sources.bucketed import write_bucketed
from lodgeflow.sources.csv import read_csv_by_name, read_drop_lines

_MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("size", T.LongType()),
        T.StructField("modified_ms", T.LongType()),
        T.StructField("loaded_ns", T.LongType()),
    ]
)


# ---------------------------------------------------------------- listing drops


def load_listing_drops(spark: SparkSession, landing_dir: str, target: str, archive_dir: str | None = None) -> list[str]:
    """Load every new CSV drop in `landing_dir` into the raw listing table at `target`.

    Drops load in binary file-name order and lines in file order; the first
    line per (listing_id, scraped_date) wins and keys already stored are
    ignored. A missing folder or a header-only file is a no-op. A manifest next
    to the table records the path, size and modification time of loaded drops, so
    a rerun skips them, while a corrected drop sent again under its old name loads
    its new keys; if a run stops
    between the append and the manifest write, the rerun's anti join adds
    nothing. With `archive_dir`, each loaded drop is copied there.
    Returns the names of the drops loaded in this run.
    """
    manifest = f"{target.rstrip('/')}_manifest"
    done = set()
    if files.exists(spark, manifest):
        loaded = spark.read.schema(_MANIFEST_SCHEMA).parquet(manifest)
        done = {tuple(r) for r in loaded.select("path", "size", "modified_ms").collect()}
    todo = [f for f in files.list_files(spark, landing_dir, ".csv") if (f.path, f.size, f.modified_ms) not in done]
    frames = []
    for f in todo:
        lines = read_drop_lines(spark, f.path, LISTING_COLUMNS)
        if lines.isEmpty():
            continue
        frames.append((f, lines))
    if not frames:
        return []
    batch = frames[0][1]
    for _, lines in frames[1:]:
        batch = batch.unionByName(lines)
    kept = raw.kept_by_month(batch, order=raw.FILE_ORDER, extra=raw.FILE_ORDER)
    append_new_listing_keys(spark, kept, target, scrape_months(batch))
    now = time.time_ns()
    entries = [(f.name, f.path, f.size, f.modified_ms, now) for f, _ in frames]
    spark.createDataFrame(entries, _MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(manifest)
    if archive_dir:
        for f, _ in frames:
            files.copy_file(spark, f.path, archive_dir)
    return [f.name for f, _ in frames]


def first_load(spark: SparkSession, drop_lines: DataFrame, target: str) -> None:
    """All-or-nothing first load of one drop: any null, missing or repeated key rejects it."""
    stored = read_stored(spark, target, stored_key_schema())
    if stored is not None and not stored.isEmpty():
        raise ValueError(f"first load into a filled table: {target}")
    staged = raw.stage_listing_lines(drop_lines, extra=raw.FILE_ORDER)
    bad = raw.key_violations(staged, LISTING_KEY).limit(5).collect()
    if bad:
        raise ValueError(f"drop rejected: {len(bad)}+ null, missing or repeated keys, e.g. {bad[0].asDict()}")
    append_new_listing_keys(spark, staged, target)


# ---------------------------------------------------------------- raw table layout


def raw_table_schemas() -> dict[str, T.StructType]:
    """The five raw tables and their fixed schemas (keys are enforced by the loaders)."""
    text = T.StringType()
    listing = T.StructType(
        listing_text_schema().fields
        + [T.StructField("source_file", text), T.StructField("line_no", T.IntegerType()), T.StructField(MONTH_PARTITION, text)]
    )
    return {
        "raw/listing": listing,
        "raw/census_counts": T.StructType(
            [T.StructField(CENSUS_KEY, text)] + [T.StructField(c, T.IntegerType()) for c in CENSUS_COUNT_COLUMNS]
        ),
        "raw/census_medians": T.StructType(
            [T.StructField(CENSUS_KEY, text)] + [T.StructField(c, T.IntegerType()) for c in CENSUS_MEDIAN_COLUMNS]
        ),
        "raw/area_codes": T.StructType([T.StructField("lga_code", text), T.StructField("lga_name", text)]),
        "raw/suburbs": T.StructType([T.StructField("lga_name", text), T.StructField("suburb_name", text)]),
    }


def create_raw_tables(spark: SparkSession, root: str) -> list[str]:
    """Create the empty raw tables under `root` (existing ones are left as they are)."""
    made = []
    for name, schema in raw_table_schemas().items():
        path = f"{root.rstrip('/')}/{name}"
        if files.exists(spark, path):
            continue
        writer = spark.createDataFrame([], schema).write
        if name == "raw/listing":
            writer = writer.partitionBy(MONTH_PARTITION)
        writer.parquet(path)
        made.append(path)
    return made


def publish_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames (marts over stored dimensions) as temporary views, recomputed on each read."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


# ---------------------------------------------------------------- reference tables


def load_keyed_table(spark: SparkSession, df: DataFrame, key: str, target: str, what: str) -> None:
    """Write a small reference table after checking its key, failing on a filled target."""
    raw.require_unique_key(df, key, what)
    stored = read_stored(spark, target)
    if stored is not None and not stored.select(key).join(df.select(key), key, "left_semi").isEmpty():
        raise ValueError(f"{what}: keys already loaded in {target}")
    df.write.mode("append").parquet(target)


def append_rows(df: DataFrame, target: str) -> None:
    """Keyless append: a reload repeats every row."""
    df.write.mode("append").parquet(target)


def load_area_files(spark: SparkSession, landing_dir: str, target: str, archive_dir: str | None = None) -> list[str]:
    """Load the census, area code and suburb CSV files of a landing folder into raw tables under `target`.

    Files are named after their table, as `census_counts.csv`. Columns are found by
    header name and empty fields are null. A missing or header-only file is skipped.
    A keyed file with a null, repeated or already stored key is rejected as a whole.
    With `archive_dir`, each loaded file is copied there. Returns the tables loaded.
    """
    kinds = {
        "census_counts": (raw.census_counts_raw, (CENSUS_KEY, *CENSUS_COUNT_COLUMNS), CENSUS_KEY, "raw/census_counts"),
        "census_medians": (raw.census_medians_raw, (CENSUS_KEY, *CENSUS_MEDIAN_COLUMNS), CENSUS_KEY, "raw/census_medians"),
        "area_codes": (raw.area_codes_raw, AREA_CODE_COLUMNS, "lga_code", "raw/area_codes"),
        "suburb_areas": (raw.suburbs_raw, SUBURB_COLUMNS, None, "raw/suburbs"),
    }
    loaded = []
    for name, (typed, columns, key, table) in kinds.items():
        path = f"{landing_dir.rstrip('/')}/{name}.csv"
        if not files.exists(spark, path):
            continue
        lines = read_csv_by_name(spark, path, columns)
        if lines.isEmpty():
            continue
        rows = typed(lines.select(*[F.nullif(c, F.lit("")).alias(c) for c in lines.columns]))
        if key:
            load_keyed_table(spark, rows, key, f"{target.rstrip('/')}/{table}", name)
        else:
            append_rows(rows, f"{target.rstrip('/')}/{table}")
        if archive_dir:
            files.copy_file(spark, path, archive_dir)
        loaded.append(name)
    return loaded


# ---------------------------------------------------------------- the warehouse


#: The table that says which others lie in buckets: `table_name`, `key` and `buckets`.
LAYOUT = "layout"


def refresh_warehouse(spark: SparkSession, inputs, warehouse_dir: str, buckets: int | None = None) -> DataFrame:
    """Rebuild every layer under `warehouse_dir` in dependency order.

    `inputs` is a `lodgeflow.jobs.Warehouse` over the source tables. Each
    layer is written and read back before the next is built, so every stage
    starts from stored tables (short lineage, recoverable after executor loss).
    A null or repeated key in a census table or the code list fails the build
    before anything is written. Listing tables lie in `buckets` by listing (by default
    as many as a shuffle has partitions, and more for large tables), so the fact, the history and the latest rows
    are built from them without a shuffle. They aren't in buckets by host, since one
    host may hold a large share of all rows. Returns one row per table with its row count.
    """
    out = warehouse_dir.rstrip("/")
    names: list[str] = []
    by_listing: list[str] = []
    raw.require_unique_key(inputs.counts_raw, CENSUS_KEY, "census counts")
    raw.require_unique_key(inputs.medians_raw, CENSUS_KEY, "census medians")
    raw.require_unique_key(inputs.area_codes, "lga_code", "area codes")

    def put(name: str, df: DataFrame, sort: list[str] | None = None) -> DataFrame:
        path = f"{out}/{name}"
        if sort:
            df = df.sortWithinPartitions(*sort)
        df.write.mode("overwrite").parquet(path)
        names.append(name)
        return spark.read.parquet(path)

    def put_by_listing(name: str, df: DataFrame, sort: str | None = None, dealt: bool = True) -> DataFrame:
        names.append(name)
        by_listing.append(name)
        return write_bucketed(df, f"{out}/{name}", "listing_id", buckets, sort, dealt)

    raw_listing = put("raw/listing", inputs.kept)
    buckets = buckets or max(int(spark.conf.get("spark.sql.shuffle.partitions")), partitions_for(raw_listing.count()))
    put("raw/listing_quarantine", raw.invalid_values(raw_listing))
    counts = put("raw/census_counts", inputs.counts_raw)
    put("raw/census_medians_source", inputs.medians_source)
    medians = put("raw/census_medians", inputs.medians_raw)
    codes = put("raw/area_codes", inputs.area_codes)
    suburbs = put("raw/suburbs", inputs.suburbs)
    bronze = put_by_listing("bronze/listing", layers.bronze_listings(raw_listing.select(*LISTING_COLUMNS)), sort="updated_at", dealt=False)
    put("bronze/area_codes", codes)
    put("bronze/census_counts", counts)
    put("bronze/census_medians", medians)
    b_suburbs = put("bronze/suburbs", layers.bronze_suburbs(suburbs))
    silver = put_by_listing("silver/listing", layers.silver_listings(bronze, codes))
    hosts = put("silver/host", layers.silver_hosts(bronze, suburbs, codes))
    put_by_listing("silver/listing_history", star.history_from_versions(bronze))
    put_by_listing("gold/dim_listing", silver)
    put("gold/dim_host", hosts)
    area = put("gold/dim_area", star.dim_area_wide(counts, medians, codes))
    pdim = put("gold/dim_property_type", star.type_dimension(bronze, "property_type", "property_id"))
    rdim = put("gold/dim_room_type", star.type_dimension(bronze, "room_type", "room_id"))
    put("gold/dim_suburb", star.dim_suburb(b_suburbs, codes))
    fact = put_by_listing("gold/fact_listing", star.fact_listing(silver, pdim, rdim))
    mart_n = put("gold/mart_listing_neighbourhood", marts.listing_neighbourhood_mart(silver, hosts))
    put("gold/mart_property_type", marts.property_type_mart(silver, hosts))
    put("gold/mart_host_neighbourhood", marts.host_neighbourhood_mart(hosts, fact))
    put("gold/best_worst_areas", analyses.best_worst_areas(analyses.area_revenue_ranks(mart_n), star.dim_area_long(area)))
    # The corrected layer: one row per listing and month, one host row per month.
    silver_c = put_by_listing("silver/listing_corrected", layers.silver_listings(bronze, codes, corrected=True, keep_date=True))
    month_latest = put_by_listing("gold/listing_month_latest", star.listing_month_latest(silver_c))
    host_month = put("gold/host_month_latest", star.host_month_latest(bronze, suburbs, codes))
    put_by_listing("gold/dim_listing_latest", star.dim_listing_latest(silver_c))
    put("gold/dim_host_latest", star.dim_host_latest(bronze, suburbs, codes))
    pdim_c = put("gold/dim_property_type_corrected", star.type_dimension(bronze, "property_type", "property_id", True))
    rdim_c = put("gold/dim_room_type_corrected", star.type_dimension(bronze, "room_type", "room_id", True))
    put_by_listing("gold/fact_listing_corrected", star.fact_listing_corrected(month_latest, pdim_c, rdim_c))
    put("gold/mart_listing_neighbourhood_corrected", marts.listing_neighbourhood_mart_corrected(month_latest, host_month))
    put("gold/mart_property_type_corrected", marts.property_type_mart_corrected(month_latest, host_month))
    put("gold/mart_host_neighbourhood_corrected", marts.host_neighbourhood_mart_corrected(month_latest, host_month))
    layout = [(name, "listing_id", buckets) for name in by_listing]
    spark.createDataFrame(layout, "table_name string, key string, buckets int").coalesce(1).write.mode("overwrite").parquet(f"{out}/{LAYOUT}")
    # The legacy marts are also published as views over the stored dimensions.
    publish_views(
        spark,
        {
            "mart_listing_neighbourhood": marts.listing_neighbourhood_mart(silver, hosts),
            "mart_property_type": marts.property_type_mart(silver, hosts),
            "mart_host_neighbourhood": marts.host_neighbourhood_mart(hosts, fact),
        },
    )
    parts = [spark.read.parquet(f"{out}/{n}").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), F.col("rows").cast("long")) for n in names]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ---------------------------------------------------------------- export


def export_tables_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str] | None = None, batch_size: int = 10_000) -> list[tuple[str, int]]:
    """Replace each named database table with a DataFrame, inserting `batch_size` rows per commit.

    Executors write in parallel, one connection per partition. Returns
    (table_name, rows_written) per table, counting rows as stored in Spark.
    """
    props = dict(properties or {})
    out = []
    for name, df in tables.items():
        (
            df.write.mode("overwrite")
            .option("truncate", "true")
            .option("batchsize", batch_size)
            .jdbc(url, name, properties=props)
        )
        out.append((name, df.count()))
    return out

