"""Named jobs over a folder of input tables.

Each public function takes a SparkSession and the folder that holds the five
input tables (`listing_scrapes`, `census_counts`, `census_medians`,
`area_codes`, `suburb_areas`, one Parquet dataset each) and returns a lazy
DataFrame. `Warehouse` wires the layers together once per folder so that the
jobs share one definition of every intermediate table. In place of a folder, jobs
also take a `StoredWarehouse`, and then start from its deduplicated tables.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import accounts, analyses, approx, audits, housing, layers, loads, marts, periods, raw, refresh, revenue, star, trends
from lodgeflow.schemas import CENSUS_COUNT_COLUMNS, CENSUS_KEY, CENSUS_MEDIAN_COLUMNS, LISTING_COLUMNS
from lodgeflow.sources import files, tables
from lodgeflow.sources.bucketed import read_bucketed
from lodgeflow.streaming import counts, ingest, live


class Warehouse:
    """The warehouse layers over one input folder, each built lazily and once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    # ------------------------------------------------------------ inputs
    @cached_property
    def lines(self) -> DataFrame:
        return tables.scrapes(self.spark, self.folder)

    @cached_property
    def area_codes(self) -> DataFrame:
        return raw.area_codes_raw(tables.area_codes(self.spark, self.folder))

    @cached_property
    def suburbs(self) -> DataFrame:
        return raw.suburbs_raw(tables.suburb_areas(self.spark, self.folder))

    @cached_property
    def counts_raw(self) -> DataFrame:
        return raw.census_counts_raw(tables.census_counts(self.spark, self.folder))

    @cached_property
    def medians_source(self) -> DataFrame:
        return tables.census_medians(self.spark, self.folder)

    @cached_property
    def medians_raw(self) -> DataFrame:
        return raw.census_medians_raw(self.medians_source)

    # ------------------------------------------------------------ raw, bronze, silver
    @cached_property
    def kept(self) -> DataFrame:
        return raw.kept_listings(self.lines)

    @cached_property
    def bronze(self) -> DataFrame:
        return layers.bronze_listings(self.kept)

    @cached_property
    def silver(self) -> DataFrame:
        return layers.silver_listings(self.bronze, self.area_codes)

    @cached_property
    def silver_corrected_dated(self) -> DataFrame:
        return layers.silver_listings(self.bronze, self.area_codes, corrected=True, keep_date=True)

    @cached_property
    def silver_hosts(self) -> DataFrame:
        return layers.silver_hosts(self.bronze, self.suburbs, self.area_codes)

    # ------------------------------------------------------------ star
    @cached_property
    def area_wide(self) -> DataFrame:
        return star.dim_area_wide(self.counts_raw, self.medians_raw, self.area_codes)

    @cached_property
    def area_wide_corrected(self) -> DataFrame:
        medians = raw.select_named(self.medians_source, (CENSUS_KEY, *CENSUS_MEDIAN_COLUMNS))
        return star.dim_area_wide(self.counts_raw, medians, self.area_codes, corrected=True)

    @cached_property
    def month_latest(self) -> DataFrame:
        return star.listing_month_latest(self.silver_corrected_dated)

    @cached_property
    def host_month(self) -> DataFrame:
        return star.host_month_latest(self.bronze, self.suburbs, self.area_codes)

    def type_dim(self, column: str, id_name: str, corrected: bool = False) -> DataFrame:
        return star.type_dimension(self.bronze, column, id_name, corrected)

    @cached_property
    def fact(self) -> DataFrame:
        silver = layers.silver_listings(self.bronze, self.area_codes, by_listing=True)
        return star.fact_listing(
            silver, self.type_dim("property_type", "property_id"), self.type_dim("room_type", "room_id")
        )

    # ------------------------------------------------------------ marts
    @cached_property
    def mart_neighbourhood(self) -> DataFrame:
        return marts.listing_neighbourhood_mart(self.silver, self.silver_hosts)

    @cached_property
    def mart_neighbourhood_corrected(self) -> DataFrame:
        return marts.listing_neighbourhood_mart_corrected(self.month_latest, self.host_month)


class StoredWarehouse(Warehouse):
    """The same layers read from a folder written by `warehouse_refresh`.

    Marts and analyses then start from stored, deduplicated and typed tables
    instead of re-deriving them from every scrape line, which is how the
    warehouse runs at scale: one full load per drop, many cheap reads.
    """

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        super().__init__(spark, warehouse_dir)
        self.root = warehouse_dir.rstrip("/")

    @cached_property
    def _buckets(self) -> dict[str, tuple[str, int]]:
        return {r["table_name"]: (r["key"], r["buckets"]) for r in self.spark.read.parquet(f"{self.root}/{loads.LAYOUT}").collect()}

    def _read(self, name: str) -> DataFrame:
        if name in self._buckets:
            return read_bucketed(self.spark, f"{self.root}/{name}", *self._buckets[name])
        return self.spark.read.parquet(f"{self.root}/{name}")

    def key_checks(self) -> DataFrame:
        """Whether the key column of each stored table identifies its rows."""
        return audits.key_checks({audits.table_label(t): self._read(t).select(k) for t, k in audits.TABLE_KEYS.items()})

    @cached_property
    def kept(self) -> DataFrame:
        return self._read("raw/listing")

    @cached_property
    def lines(self) -> DataFrame:
        return self.kept

    @cached_property
    def area_codes(self) -> DataFrame:
        return self._read("raw/area_codes")

    @cached_property
    def suburbs(self) -> DataFrame:
        return self._read("raw/suburbs")

    @cached_property
    def counts_raw(self) -> DataFrame:
        return self._read("raw/census_counts")

    @cached_property
    def medians_source(self) -> DataFrame:
        return self._read("raw/census_medians_source")

    @cached_property
    def medians_raw(self) -> DataFrame:
        return self._read("raw/census_medians")

    @cached_property
    def bronze(self) -> DataFrame:
        return self._read("bronze/listing")

    @cached_property
    def silver(self) -> DataFrame:
        return self._read("gold/dim_listing")

    @cached_property
    def silver_hosts(self) -> DataFrame:
        return self._read("gold/dim_host")

    @cached_property
    def area_wide(self) -> DataFrame:
        return self._read("gold/dim_area")

    @cached_property
    def fact(self) -> DataFrame:
        return self._read("gold/fact_listing")

    @cached_property
    def silver_corrected_dated(self) -> DataFrame:
        return self._read("silver/listing_corrected")

    @cached_property
    def month_latest(self) -> DataFrame:
        return self._read("gold/listing_month_latest")

    @cached_property
    def host_month(self) -> DataFrame:
        return self._read("gold/host_month_latest")

    @cached_property
    def mart_neighbourhood(self) -> DataFrame:
        return self._read("gold/mart_listing_neighbourhood")

    @cached_property
    def mart_neighbourhood_corrected(self) -> DataFrame:
        return self._read("gold/mart_listing_neighbourhood_corrected")


def _layers(spark: SparkSession, source: str | Warehouse) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse(spark, source)


# ---------------------------------------------------------------- loads


def incremental_load_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every drop loaded in file-name order; the first line per key wins."""
    return _layers(spark, folder).kept


def first_load_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The keys that block the all-or-nothing first load of the May 2020 drop (empty when valid)."""
    return raw.first_load_violations(_layers(spark, folder).lines)


def load_census_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Census counts as loaded into the raw layer, one row per area and count column; a null or repeated code fails."""
    w = _layers(spark, folder)
    counts = raw.require_unique_key(w.counts_raw, CENSUS_KEY, "census counts")
    return raw.long_fields(counts, (CENSUS_KEY,), CENSUS_COUNT_COLUMNS)


def load_census_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Census medians as loaded into the raw layer, every measure an int (averages rounded); a null or repeated code fails."""
    return raw.require_unique_key(_layers(spark, folder).medians_raw, CENSUS_KEY, "census medians")


def load_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The area code list as loaded into the raw layer; a null or repeated code fails."""
    return raw.require_unique_key(_layers(spark, folder).area_codes, "lga_code", "area codes")


def load_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    """The suburb-to-area map as one keyless load appends it."""
    return _layers(spark, folder).suburbs


def load_report_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: lines read, rows kept by the keyed load and lines skipped as repeats or known keys."""
    return raw.load_report(_layers(spark, folder).lines)


def duplicate_scrape_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Listing keys on two or more lines, with line, version and file counts and the winning file."""
    return raw.duplicate_keys(_layers(spark, folder).lines)


def late_scrape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop: lines scraped for another month, and whether a later month's drop landed first."""
    return raw.late_scrapes(_layers(spark, folder).lines)


def validate_listing_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values the typed layers cannot read, so a bad drop is found before a build fails on it."""
    return raw.invalid_values(_layers(spark, folder).kept)


# ---------------------------------------------------------------- bronze and silver


def bronze_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Kept raw rows with an MD5 transaction id and the scrape date as a date."""
    return _layers(spark, folder).bronze


def bronze_suburbs(spark: SparkSession, folder: str) -> DataFrame:
    """The suburb map numbered by name, ids padded with the digit 1 as the legacy table does."""
    return layers.bronze_suburbs(_layers(spark, folder).suburbs)


def bronze_suburbs_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The suburb map numbered by name with unique zero-padded ids."""
    return layers.bronze_suburbs(_layers(spark, folder).suburbs, corrected=True)


def bronze_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze copy of the raw area code table."""
    return load_area_codes(spark, folder)


def bronze_census_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze copy of the raw census count table, one row per area and count column."""
    return load_census_counts(spark, folder)


def bronze_census_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze copy of the raw census median table."""
    return load_census_medians(spark, folder)


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, lower-cased listing observations with their area code (legacy score rules)."""
    return _layers(spark, folder).silver


def silver_listings_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Silver listings with each score from its own column, missing scores null, one code per name."""
    w = _layers(spark, folder)
    return layers.silver_listings(w.bronze, w.area_codes, corrected=True)


def silver_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """One cleaned host row per kept listing row, neighbourhood resolved to an area (legacy fan-out kept)."""
    return _layers(spark, folder).silver_hosts


# ---------------------------------------------------------------- star


def dim_area(spark: SparkSession, folder: str) -> DataFrame:
    """Census counts and medians per census area with its lower-cased name, one row per area and field."""
    return star.dim_area_long(_layers(spark, folder).area_wide)


def dim_area_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The area dimension with the two census averages kept to two decimals."""
    return star.dim_area_long(_layers(spark, folder).area_wide_corrected, corrected=True)


def dim_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids per distinct property-type spelling (legacy: case variants get separate ids)."""
    return _layers(spark, folder).type_dim("property_type", "property_id")


def dim_property_type_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids per lower-cased property type."""
    return _layers(spark, folder).type_dim("property_type", "property_id", corrected=True)


def dim_room_type(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids per distinct room-type spelling (legacy)."""
    return _layers(spark, folder).type_dim("room_type", "room_id")


def dim_room_type_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Dense ids per lower-cased room type."""
    return _layers(spark, folder).type_dim("room_type", "room_id", corrected=True)


def dim_suburb(spark: SparkSession, folder: str) -> DataFrame:
    """Numbered suburb rows with their area code and lower-cased names."""
    w = _layers(spark, folder)
    return star.dim_suburb(layers.bronze_suburbs(w.suburbs), w.area_codes)


def dim_host(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy host dimension: the silver host rows, one per observation."""
    return _layers(spark, folder).silver_hosts


def dim_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy listing dimension: the silver listing rows, one per observation."""
    return _layers(spark, folder).silver


def dim_host_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per host: its newest observation, cleaned, neighbourhood resolved once."""
    w = _layers(spark, folder)
    return star.dim_host_latest(w.bronze, w.suburbs, w.area_codes)


def dim_listing_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing: its newest typed observation."""
    return star.dim_listing_latest(_layers(spark, folder).silver_corrected_dated)


def listing_month_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listing and month: the newest scrape that month."""
    return _layers(spark, folder).month_latest


def host_month_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per host and month: the host's newest cleaned observation that month."""
    return _layers(spark, folder).host_month


def fact_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct monthly listing facts with type ids (legacy: case variants multiply rows)."""
    return _layers(spark, folder).fact


def fact_listing_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per listing and month with one id per lower-cased type."""
    w = _layers(spark, folder)
    return star.fact_listing_corrected(
        w.month_latest,
        w.type_dim("property_type", "property_id", corrected=True),
        w.type_dim("room_type", "room_id", corrected=True),
    )


def listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history: one version per listing and scrape date, the newest one open."""
    return star.history_from_versions(_layers(spark, folder).bronze)


# ---------------------------------------------------------------- marts


def mart_listing_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly activity, price, host and revenue measures per listing neighbourhood (legacy rules)."""
    return _layers(spark, folder).mart_neighbourhood


def mart_listing_neighbourhood_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly neighbourhood measures without host fan-out, in date order."""
    return _layers(spark, folder).mart_neighbourhood_corrected


def mart_property_type(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly measures per property type, room type and capacity (legacy rules)."""
    w = _layers(spark, folder)
    return marts.property_type_mart(w.silver, w.silver_hosts)


def mart_property_type_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly property-type measures under the corrected rules, with percent changes."""
    w = _layers(spark, folder)
    return marts.property_type_mart_corrected(w.month_latest, w.host_month)


def mart_host_neighbourhood(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly distinct hosts and summed nightly prices per host neighbourhood (legacy rules)."""
    w = _layers(spark, folder)
    return marts.host_neighbourhood_mart(w.silver_hosts, w.fact)


def mart_host_neighbourhood_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly distinct hosts and stay-based revenue per host neighbourhood."""
    w = _layers(spark, folder)
    return marts.host_neighbourhood_mart_corrected(w.month_latest, w.host_month)


# ---------------------------------------------------------------- analyses


def area_revenue_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Total revenue per neighbourhood since April 2020 (text month order), ranked from both ends."""
    return analyses.area_revenue_ranks(_layers(spark, folder).mart_neighbourhood)


def best_worst_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Census profile of the three highest and lowest revenue areas."""
    w = _layers(spark, folder)
    return analyses.best_worst_areas(analyses.area_revenue_ranks(w.mart_neighbourhood), star.dim_area_long(w.area_wide))


def best_worst_areas_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Census profile of the top and bottom three areas by corrected revenue since April 2020."""
    w = _layers(spark, folder)
    ranks = analyses.area_revenue_ranks(w.mart_neighbourhood_corrected, corrected=True)
    return analyses.best_worst_areas(ranks, star.dim_area_long(w.area_wide))


def age_revenue_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of monthly neighbourhood revenue with the area's median age."""
    w = _layers(spark, folder)
    return analyses.census_correlations(w.mart_neighbourhood, w.area_wide, analyses.CORRELATED[:1])


def census_revenue_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlations of monthly neighbourhood revenue with median age, mortgage, income and rent."""
    w = _layers(spark, folder)
    return analyses.census_correlations(w.mart_neighbourhood, w.area_wide)


def census_revenue_correlations_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The four census correlations over the corrected neighbourhood mart."""
    w = _layers(spark, folder)
    return analyses.census_correlations(w.mart_neighbourhood_corrected, w.area_wide)


def top_areas_by_revenue_per_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The five neighbourhoods with most revenue per active listing (a null ratio ranks first)."""
    return analyses.top_areas_by_revenue_per_listing(_layers(spark, folder).mart_neighbourhood)


def stays_in_top_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Total stays per type and capacity within the five top revenue-per-listing areas."""
    w = _layers(spark, folder)
    top = analyses.top_areas_by_revenue_per_listing(w.mart_neighbourhood)
    return analyses.stays_in_areas(w.silver, top)


def stays_in_top_areas_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Stays per type and capacity in the corrected top five areas, one row per listing and month."""
    w = _layers(spark, folder)
    top = analyses.top_areas_by_revenue_per_listing(w.mart_neighbourhood_corrected, nulls_first=False)
    return analyses.stays_in_areas(w.month_latest, top)


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-listing hosts concentrated in one area or spread across areas (legacy counting)."""
    return analyses.host_concentration(_layers(spark, folder).silver)


def host_concentration_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-listing hosts by area concentration, each listing once, hosts without area 'Unknown'."""
    return analyses.host_concentration_corrected(_layers(spark, folder).month_latest)


def host_total(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct hosts with a listing observation."""
    return analyses.host_total(_layers(spark, folder).silver)


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Per host: listings, areas, months, rows and active rows."""
    return analyses.host_portfolio(_layers(spark, folder).silver)


def mortgage_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The area whose once-observed listings most often earn a year of median mortgage (legacy rules)."""
    w = _layers(spark, folder)
    return analyses.mortgage_coverage(w.silver, w.area_wide)


def mortgage_coverage_corrected(spark: SparkSession, folder: str) -> DataFrame:
    """The area whose single-listing hosts most often cover a year of mortgage from last-12-month revenue."""
    w = _layers(spark, folder)
    return analyses.mortgage_coverage_corrected(w.month_latest, w.area_wide)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's revenue as known at the end of every date on which a drop arrived."""
    return revenue.revenue_restatements(_layers(spark, folder).lines)


def host_tenure_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue by the years since hosts began, per host and per active listing."""
    w = _layers(spark, folder)
    return revenue.host_tenure_revenue(w.month_latest, w.bronze)


def revenue_by_superhost_status(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue of superhosts and other hosts, by the status each held at the time."""
    w = _layers(spark, folder)
    return revenue.revenue_by_superhost_status(w.month_latest, w.bronze)


def predict_listing_prices(spark: SparkSession, folder: str) -> DataFrame:
    """An expected price for each active listing of the newest month, from earlier months."""
    return revenue.predicted_prices(_layers(spark, folder).month_latest)


def answers(spark: SparkSession, source: str | Warehouse) -> DataFrame:
    """The answers to all business questions in one table, one row per number."""
    one = analyses.as_answers
    parts = [
        analyses.area_profile_answers("best_worst_areas", best_worst_areas(spark, source)),
        one("age_revenue_correlation", age_revenue_correlation(spark, source)),
        one("census_revenue_correlations", census_revenue_correlations(spark, source)),
        one("stays_in_top_areas", stays_in_top_areas(spark, source), "listing_neighbourhood"),
        one("host_concentration", host_concentration(spark, source), "lga_concentration"),
        one("host_total", host_total(spark, source)),
        one("mortgage_coverage", mortgage_coverage(spark, source), "listing_neighbourhood"),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------- audits and sketches


def host_area_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Each host neighbourhood text with the area and code it resolves to."""
    w = _layers(spark, folder)
    return audits.host_area_resolution(w.kept, w.suburbs, w.area_codes)


def listing_area_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing neighbourhood text with its area code, exposing names that do not match."""
    w = _layers(spark, folder)
    return audits.listing_area_match(w.kept, w.area_codes)


def census_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Area codes across the code list and both census tables, flagging where each is missing."""
    w = _layers(spark, folder)
    return audits.census_code_coverage(w.area_codes, w.counts_raw, w.medians_raw)


def category_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Property and room types spelt differently only in letter case."""
    return audits.category_case_variants(_layers(spark, folder).kept)


def listings_changing_area(spark: SparkSession, folder: str) -> DataFrame:
    """Listings observed under two or more area codes."""
    return audits.listings_changing_area(_layers(spark, folder).silver)


def suburbs_in_several_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Suburb names listed under two or more areas, with the area a host resolves to."""
    return audits.suburbs_in_several_areas(_layers(spark, folder).suburbs)


def review_score_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean review scores per neighbourhood, with the rating's change from the previous month."""
    return analyses.review_score_trends(_layers(spark, folder).month_latest)


def active_listing_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Each area's monthly active listings split into new, returned, stayed and moved ones, and those that left."""
    return housing.active_listing_flows(_layers(spark, folder).month_latest)


def short_let_income_vs_rent(spark: SparkSession, folder: str) -> DataFrame:
    """What active listings earn in a month against the area's long-term rent, and their number per resident."""
    w = _layers(spark, folder)
    return housing.short_let_income_vs_rent(w.month_latest, w.counts_raw, w.medians_raw)


def hosts_over_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Different hosts per area over every span of months, from stored monthly sets."""
    return periods.hosts_over_periods(periods.host_sets(_layers(spark, folder).month_latest, tables.new_work_dir(spark, "host-sets")))


def revenue_correlations_over_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The census correlations over every span of months, from stored monthly sums."""
    w = _layers(spark, folder)
    sums = periods.revenue_moments(w.mart_neighbourhood_corrected, w.area_wide, tables.new_work_dir(spark, "revenue-moments"))
    return periods.correlations_over_periods(sums)


def listing_retention(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each month's new listings that is still active in every later month."""
    return housing.listing_retention(_layers(spark, folder).month_latest)


def stays_with_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Stays, hosts and revenue by area, types and capacity, with every subtotal."""
    return housing.stays_with_subtotals(_layers(spark, folder).month_latest)


def same_listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price changes per area over listings priced in both months, as a ratio and as an index."""
    return trends.same_listing_price_index(_layers(spark, folder).month_latest)


def forecast_area_stays(spark: SparkSession, folder: str) -> DataFrame:
    """Stays expected per area in the coming month, with the forecasts that past months would have had."""
    return trends.forecast_area_stays(_layers(spark, folder).month_latest)


def linked_host_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Host accounts that probably belong to one operator, with the operator's hosts and listings."""
    return accounts.linked_host_accounts(_layers(spark, folder).kept)


def suggest_suburb_names(spark: SparkSession, folder: str) -> DataFrame:
    """Known names that unmatched host neighbourhoods probably misspell."""
    w = _layers(spark, folder)
    return audits.suggested_suburb_names(host_area_resolution(spark, folder), w.suburbs, w.area_codes)


def host_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Month-to-month changes of each host's name, superhost flag and neighbourhood."""
    return audits.host_attribute_changes(_layers(spark, folder).host_month)


def placeholder_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Kept rows priced at the placeholder 9999, per drop and area."""
    return audits.placeholder_prices(_layers(spark, folder).kept)


def approx_host_total(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct hosts (HyperLogLog++, within 2%)."""
    return approx.approx_host_total(_layers(spark, folder).silver)


def approx_distinct_hosts_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct hosts per neighbourhood and month for dashboards."""
    return approx.approx_distinct_hosts_by_area_month(_layers(spark, folder).silver)


def approx_median_price_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median active price per neighbourhood and month."""
    return approx.approx_median_price_by_area_month(_layers(spark, folder).silver)



# ---------------------------------------------------------------- streams and refreshes


def _scrape_source(folder: str) -> str:
    """The stream source for a folder: its listing_scrapes dataset as a file glob."""
    return f"{folder.rstrip('/')}/{{{tables.SCRAPES}}}.parquet"


def stream_ingest_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the scrape lines as a file stream into a fresh raw table; returns that table."""
    work = tables.new_work_dir(spark, "stream-ingest")
    ingest.run_ingest(spark, _scrape_source(folder), f"{work}/raw_listings", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/raw_listings").select(*LISTING_COLUMNS, *ingest.LINE_EXTRA)


def stream_listing_history(spark: SparkSession, folder: str) -> DataFrame:
    """Listing history kept current from the ingest stream, one micro-batch at a time."""
    work = tables.new_work_dir(spark, "stream-history")
    return live.run_history_stream(spark, _scrape_source(folder), work).select(*star.HISTORY_COLUMNS)


def stream_neighbourhood_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Corrected neighbourhood mart kept current from the ingest stream."""
    w = _layers(spark, folder)
    work = tables.new_work_dir(spark, "stream-mart")
    return live.run_neighbourhood_mart_stream(spark, _scrape_source(folder), w.suburbs, w.area_codes, work)


def stream_active_listings_by_area_month(spark: SparkSession, folder: str) -> DataFrame:
    """Live kept, active and distinct listing counts per neighbourhood and month."""
    work = tables.new_work_dir(spark, "stream-counts")
    return counts.run_active_counts_stream(spark, _scrape_source(folder), work).select(
        "listing_neighbourhood", "month", "total_rows", "active_rows", "listings"
    )


def incremental_mart_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply drops one at a time, refreshing only touched months of the corrected mart."""
    w = _layers(spark, folder)
    work = tables.new_work_dir(spark, "mart-refresh")
    return refresh.apply_drops_one_by_one(spark, w.lines, w.suburbs, w.area_codes, work)


def warehouse_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild every warehouse layer into a fresh folder; one row per table with its row count."""
    return loads.refresh_warehouse(spark, _layers(spark, folder), tables.new_work_dir(spark, "warehouse"))


#: Where the warehouse of each input folder was built, by Spark application.
_BUILT: dict[tuple[str, str], str] = {}


def _refreshed(spark: SparkSession, folder: str) -> StoredWarehouse:
    """The stored warehouse of `folder`, built by the first job of the application that asks for it."""
    made = (spark.sparkContext.applicationId, folder)
    if made not in _BUILT or not files.exists(spark, _BUILT[made]):
        root = tables.new_work_dir(spark, "warehouse")
        loads.refresh_warehouse(spark, _layers(spark, folder), root)
        _BUILT[made] = root
    return StoredWarehouse(spark, _BUILT[made])


def business_questions_report(spark: SparkSession, folder: str) -> DataFrame:
    """The answers to all business questions, from the dimensions and marts of the stored warehouse."""
    return answers(spark, _refreshed(spark, folder))


def warehouse_key_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the key column of each table of the stored warehouse identifies its rows."""
    return _refreshed(spark, folder).key_checks()
