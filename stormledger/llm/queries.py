"""Corpus jobs over a folder of tables, each a function (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.llm import language_id, license_scan, main_text, near_duplicates, one_bit_search, piece_encoding, pseudonyms, quality_rules, repeated_runs, source_mix, token_alignment, token_files, url_filter
from stormledger.session import work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and the number of its links."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"), count="n_links")


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept from learning, to measure predictions on: a quarter, by a hash of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from labelled documents outside the held-out quarter."""
    documents = _table(spark, tables_dir, "documents")
    model = language_id.fit_language_model(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"), language_id.language("text", model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def document_piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digests of every document's piece ids and of the text decoded from them."""
    encoded = _table(spark, tables_dir, "documents").select("doc_id", piece_encoding.piece_ids("text").alias("ids"))
    decoded = encoded.select("doc_id", "ids", piece_encoding.piece_text("ids").alias("decoded"))
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict of every document; documents labelled good are the trusted ones."""
    documents = _table(spark, tables_dir, "documents")
    trusted = _table(spark, tables_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return quality_rules.judged(documents, quality_rules.fit_run_weights(documents, trusted))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.page_text("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document is taken so that sources reach their target weights."""
    return source_mix.mix_sources(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return one_bit_search.nearest(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each web page's address is allowed or blocked, and by which rule."""
    classifier = url_filter.train_url_classifier(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(_table(spark, tables_dir, "pages"), classifier)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with pseudonyms for personal data and secrets, and their number."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.with_pseudonyms(documents, key=pseudonyms.pseudonym_key(spark), count="n_pseudonyms")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return license_scan.scan_licenses(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, read back from token files of the whole table."""
    folder = work_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), folder)
    found = token_files.read_token_files(spark, folder)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number and digest of every text's runs, its run of most periods, and a digest of the text without repeats."""
    found = documents.select("doc_id", repeated_runs.without_runs("text").alias("found")).select("doc_id", "found.*")
    # Runs are in order, so of equal numbers of periods the first one stays.
    more = lambda best, run: best.isNull() | (run.length.cast("long") * best.period > best.length.cast("long") * run.period)
    top = F.reduce("runs", F.lit(None).cast(repeated_runs.RUN), lambda best, run: F.when(more(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period))
    found = found.select("*", top.alias("top"), F.array_join(lines, "").alias("lines"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"top.{c}").cast("long").alias(c) for c in ("start", "length", "period")),
        F.expr("1000L * top.length div top.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def document_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the ids of two tokenizers meet in every document, with a digest of the groups."""
    aligned = token_alignment.aligned_tokens(_table(spark, tables_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = token_alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
