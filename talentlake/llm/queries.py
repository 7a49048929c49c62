"""The text-preparation jobs as functions of a session and the folder that holds the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.session import materialize, new_run_dir

from . import (chat_format, collocations, decontamination, html_text, jaccard_join, piece_codec, product_search,
               quality_rules, secret_scan, spelling, surrogates, token_counts, token_files)
from .shipping import ship_package


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def token_counts_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens that each document takes, for budgets and mixing weights."""
    return _table(spark, folder, "documents").select(
        "doc_id", token_counts.count_tokens("text").alias("n_tokens"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of each document, and whether decoding them gives its text back."""
    encoded = _table(spark, folder, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"), piece_codec.encode_pieces("text").alias("piece_ids"))
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"),
                          (piece_codec.decode_pieces("piece_ids") == F.col("text")).alias("restored"))


def format_chats(turns: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their token sequences."""
    return chat_format.conversation_digests(chat_format.format_conversations(turns))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    return (_table(spark, folder, "pages")
            .select("page_id", "url", html_text.extract_main_text("html").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that repeat a benchmark passage, and which items they come from."""
    found = decontamination.find_contamination(_table(spark, folder, "documents").select("doc_id", "text"),
                                               _table(spark, folder, "benchmark"), result="found")
    return found.select("doc_id", "found.n_words", "found.n_hit", F.size("found.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("found.item_ids", ","), 256).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of word shingles and the component of near copies it belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether the weighed rules keep it."""
    stats = materialize(_table(spark, folder, "documents").select("doc_id", quality_rules.text_statistics("text").alias("stats")))
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return stats.select("doc_id", *(f"stats.{name}" for name in base),
                        quality_rules.fails_outright(F.col("stats")).alias("base_failed"),
                        quality_rules.judge_quality(stats).alias("kept"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts of the known forms, and where they and random strings are."""
    documents = _table(spark, folder, "documents")
    model = secret_scan.train_model(secret_scan.labelled_samples(documents))
    found = documents.select("doc_id", secret_scan.find_secrets("text", model).alias("spans"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select(
        "doc_id", *(count(kind) for kind in secret_scan.KNOWN),
        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def pseudonymous_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose personal data is replaced by consistent surrogates."""
    return surrogates.replace_personal_data(_table(spark, folder, "documents").select("doc_id", "text"),
                                            spark.conf.get("talentlake.surrogate.key", "talentlake"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read them back: place, length and checksum of each."""
    target = new_run_dir(spark, "token_files")
    files = materialize(token_files.write_token_files(_table(spark, folder, "documents"), target))
    return token_files.read_token_files(files, target).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    return product_search.top_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def spelling_forms(occurrences: DataFrame) -> DataFrame:
    """Frequent words with the word each looks like a misspelling of, and where such forms lead."""
    return spelling.spelling_variants(occurrences)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))
