"""Named jobs over a folder of corpus tables.

Each function takes a SparkSession and a folder with one Parquet dataset per
table (`documents`, `labels`, `benchmark`, `pages`, `embeddings`) and returns a
DataFrame over the whole of its table.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm import credentials, decontaminate, embeddings, lines, mixing, privacy, quality, simhash, urls, warc, whitening
from lodgeflow.sources.tables import new_work_dir, read_table

LINE_DOCUMENTS = 10
#: (verdict, host, path): rules that come before a host's reputation.
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more documents have them."""
    kept = lines.drop_repeated_lines(read_table(spark, folder, "documents"), min_documents=LINE_DOCUMENTS)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, their personal data replaced by pseudonyms.

    Set `spark.lodgeflow.pseudonymKey` to keep pseudonyms alike between runs;
    otherwise each run draws its own key.
    """
    key = spark.conf.get("spark.lodgeflow.pseudonymKey", None) or secrets.token_hex(16)
    return privacy.pseudonymise(read_table(spark, folder, "documents"), key)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and the group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, distance=4)
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by rules and by how labelled pages of its host turned out."""
    labels = read_table(spark, folder, "labels")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    found = urls.judge_urls(read_table(spark, folder, "pages"), labels.select(F.col("doc_id").alias("id"), bad.alias("bad")), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed as evenly as repeating a source at most twice allows."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), most_epochs=2.0)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between embeddings of one label with a cosine of 0.98 or more."""
    found = embeddings.near_vectors(read_table(spark, folder, "embeddings"), threshold=0.98)
    return found.withColumnsRenamed({"id": "vec_id", "component": "component_id"})


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four main components of every embedding, scaled to variance one."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), components=4, steps=256)
    return found.withColumn("deviation", F.col("deviation").try_cast("long")).withColumnRenamed("id", "vec_id")


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The credentials in every document: those that patterns find, and tokens of a like format.

    The formats are learnt from what the patterns find in the same documents.
    Spans are written as kind:start:end; the kind of a learnt one begins with `like_`.
    """
    docs = read_table(spark, folder, "documents")
    formats = credentials.learn_formats(credentials.labelled_tokens(docs.select("text")))
    found = credentials.find_credentials(docs, formats)

    def written(spans: Column) -> Column:
        texts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(texts, ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Patterns may overlap and keep their order; a learnt span never starts where another one does.
    likely = F.transform("likely", lambda s: s.withField("kind", F.concat(F.lit("like_"), s["kind"])))
    place = lambda a, b: F.when(a["start"] < b["start"], -1).when(a["start"] > b["start"], 1).otherwise(a["order"] - b["order"])
    ordered = F.array_sort(F.transform(F.concat("known", likely), lambda s, i: s.withField("order", i)), place)
    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, credentials.KINDS),
        F.sha2(written(F.col("known")), 256).alias("base_sha256"),
        written(ordered).alias("spans"),
    )


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of a document's words, and one at least, come from a benchmark."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is found in benchmark items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=13)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and return what they hold of each page."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path, date="2024-01-01T00:00:00Z")
    length = F.regexp_extract("http_headers", r"(?i)(?:^|\n)Content-Length: *(\d+)", 1)
    records = warc.read_archives(spark, path).withColumn(
        "page", F.regexp_extract(F.when(F.col("record_type") == "metadata", F.col("payload").cast("string")), r"page: (-?\d+)", 1)
    )
    full = F.col("record_type") == "response"
    sized = records.select(
        "*",
        F.when(full, F.octet_length("payload")).otherwise(F.nullif(length, F.lit("")).cast("long")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("digest"),
    )
    captures = warc.assemble_captures(sized.drop("payload", "http_headers").checkpoint())
    pages = captures.select(
        F.nullif(F.col("metadata.page"), F.lit("")).cast("long").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", F.coalesce("refers_to", "record_id").alias("original"), "record_id",
    )
    originals = pages.where(full).select(F.col("record_id").alias("original"), F.col("page_id").alias("first")).distinct()
    return pages.join(originals, "original", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", F.when(~full, F.col("first")).alias("refers_to")
    )


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def _quality_model(spark: SparkSession, folder: str) -> quality.NeighbourModel:
    """Learnt from documents outside the held-out third."""
    labels = read_table(spark, folder, "labels").where(~_held_out(F.col("doc_id")))
    return quality.train(read_table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    scores = quality.quality_scores(read_table(spark, folder, "documents"), _quality_model(spark, folder))
    return scores.select(
        F.col("id").alias("doc_id"), F.coalesce(_held_out(F.col("id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those that the quality model rejects."""
    return quality.keep_good(docs, _quality_model(spark, folder))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without lines that ten or more of them have; `n_chars` counts what is left."""
    kept = lines.drop_repeated_lines(docs, min_documents=LINE_DOCUMENTS)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` with one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` without those of which a twentieth or more comes from benchmark items.

    Whole rows pass through the scan in place of their ids, so none is shuffled, and
    rows without an id or with a repeated one are judged by their own text.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = decontaminate.contamination(rows, read_table(spark, folder, "benchmark"), id_column="row", window=13)
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select("id.*")


def mix_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """`docs` mixed as evenly as repeating a source at most twice allows."""
    return mixing.mix_sources(docs, most_epochs=2.0)
