"""Column helpers, strict reads, rounding, percent changes and history batches."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lodgeflow.functions import dates, numbers, text
from lodgeflow.plans import layers, raw
from lodgeflow.schemas import LISTING_COLUMNS
from tiny import listing_rows


def _one(spark, expr, schema="x string", value=None):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_staging_tokens(spark):
    df = spark.createDataFrame([(v,) for v in [None, "", "N/A", "NA", "nan", "null", " NaN", "N/a", "x"]], "x string")
    assert [r[0] for r in df.select(text.stage_text("x")).collect()] == ["NaN"] * 6 + [" NaN", "N/a", "x"]


def test_ids(spark):
    df = spark.createDataFrame([(n,) for n in [1, 11, 111, 1111, 11111, 123456]], "n int")
    legacy = [r[0] for r in df.select(text.pad_with_ones("n")).collect()]
    assert legacy == ["11111", "11111", "11111", "11111", "11111", "12345"]
    fixed = [r[0] for r in df.select(text.pad_with_zeros("n")).collect()]
    assert fixed == ["00001", "00011", "00111", "01111", "11111", "123456"]
    assert _one(spark, text.code_suffix(F.lit("LGA10050"))) == "10050"


def test_exact_rounding(spark):
    assert _one(spark, numbers.exact_money_ratio(F.lit(Decimal("1.005")).cast("decimal(10,3)"), F.lit(1))) == Decimal("1.01")
    assert _one(spark, numbers.exact_ratio(F.lit(2), F.lit(3))) == Decimal("0.67")
    assert _one(spark, numbers.exact_ratio(F.lit(-1), F.lit(200))) == Decimal("-0.01")
    assert _one(spark, numbers.exact_ratio(F.lit(1), F.lit(0))) is None
    assert _one(spark, numbers.round_half_up_int(F.lit(2.5))) == 3
    assert _one(spark, numbers.round_half_up_int(F.lit(0.8))) == 1


@pytest.mark.parametrize(
    "cur,prev,legacy,fixed",
    [(150, 100, 0, Decimal("50.00")), (300, 100, 200, Decimal("200.00")), (50, 100, 0, Decimal("-50.00")),
     (5, 0, 0, None), (5, None, 0, None), (0, 3, -100, Decimal("-100.00"))],
)
def test_percent_changes(spark, cur, prev, legacy, fixed):
    df = spark.createDataFrame([(cur, prev)], "c long, p long")
    row = df.select(numbers.pct_change_truncated("c", "p"), numbers.pct_change_decimal("c", "p")).first()
    assert (row[0], row[1]) == (legacy, fixed)


def test_strict_reads(spark):
    df = spark.createDataFrame([("3.0",), ("NaN",), ("12",), ("-4",)], "x string")
    assert [r[0] for r in df.select(numbers.text_to_int("x", "x")).collect()] == [3, None, 12, -4]
    for bad in ["3.5", " 3", "9999999999", "abc"]:
        with pytest.raises(Exception):
            _one(spark, numbers.text_to_int("x", "x"), value=bad)
    assert _one(spark, numbers.text_to_money("x", "x"), value="99.0") == Decimal("99.00")
    with pytest.raises(Exception):
        _one(spark, numbers.text_to_money("x", "x"), value="1 000")
    assert _one(spark, dates.dmy_normalized("x"), value="21/2/2011") == "21/02/2011"
    with pytest.raises(Exception):
        _one(spark, dates.dmy_normalized("x"), value="30/2/2011")


def test_invalid_values_are_listed(spark):
    # Made-up rows with unreadable values.
    rows = listing_rows([
        {"listing_id": "1", "scraped_date": "2020-05-12", "price": "12 0", "accommodates": "2.5"},
        {"listing_id": "2", "scraped_date": "2020-05-12", "host_since": "31/2/2011"},
        {"listing_id": "3", "scraped_date": "2020-05-12", "review_scores_rating": "123456789.0"},
        {"listing_id": "4", "scraped_date": "2020-05-12"},
    ])
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", source_file string, line_no int, arrived_at timestamp_ntz")
    bad = {(r.listing_id, r.column_name, r.value) for r in raw.invalid_values(raw.kept_listings(df)).collect()}
    assert bad == {("1", "price", "12 0"), ("1", "accommodates", "2.5"), ("2", "host_since", "31/2/2011"),
                   ("3", "review_scores_rating", "123456789.0")}


def test_a_line_feed_makes_a_value_invalid(spark):
    df = spark.createDataFrame([("3", "1.5", "2020-05-12", "1/2/2020")], "n string, d string, iso string, dmy string")
    valid = lambda end: [
        numbers.valid_integer_text(F.concat("n", F.lit(end))), numbers.valid_decimal_text(F.concat("d", F.lit(end))),
        dates.iso_date_or_null(F.concat("iso", F.lit(end))).isNotNull(), dates.dmy_date_or_null(F.concat("dmy", F.lit(end))).isNotNull(),
    ]
    assert list(df.select(*valid("")).first()) == [True] * 4
    assert list(df.select(*valid("\n")).first()) == [False] * 4


def test_silver_listings_fail_on_unreadable_host_since(spark):
    # Made-up row with an impossible host start date.
    rows = listing_rows([{"listing_id": "1", "scraped_date": "2020-05-12", "host_since": "31/2/2011"}])
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS) + ", source_file string, line_no int, arrived_at timestamp_ntz")
    codes = spark.createDataFrame([("10050", "Randwick")], "lga_code string, lga_name string")
    silver = layers.silver_listings(layers.bronze_listings(raw.kept_listings(df).select(*LISTING_COLUMNS)), codes)
    with pytest.raises(Exception):
        silver.collect()
