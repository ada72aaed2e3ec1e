"""One function per corpus job: each takes the session and a folder of tables."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import alignment, contamination, fingerprints, language, licences, line_windows, mixing, near_duplicates, neighbours, quality, sanitisation, token_shards, url_rules, vector_codes
from roadlens.session import run_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


#: Ids up to which their list is sent to every task: some 100 MB at most.
BROADCAST_IDS = 5_000_000


def marked_documents(docs: DataFrame, labels: DataFrame, most_sent: int = BROADCAST_IDS) -> DataFrame:
    """All documents, with ``trusted`` true for those that people have marked as good.

    Up to ``most_sent`` ids are sent to every task, so that no text is shuffled; a longer list is joined like any other.
    """
    good = labels.filter("quality = 1").select("doc_id", F.lit(True).alias("trusted")).distinct()
    found = docs.join(F.broadcast(good) if good.count() <= most_sent else good, "doc_id", "left")
    return found.select(*docs.columns, F.coalesce("trusted", F.lit(False)).alias("trusted"))


def trusted_documents(docs: DataFrame, labels: DataFrame, most_sent: int = BROADCAST_IDS) -> DataFrame:
    """All documents that people have marked as good."""
    return marked_documents(docs, labels, most_sent).filter("trusted").drop("trusted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Surface measures, likelihood score and verdict for every document."""
    docs = table(spark, root, "documents")
    return quality.quality_rules(docs, marked_documents(docs, table(spark, root, "labels")), picked=F.col("trusted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Component of near copies for every document, linked on two-word shingles."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"), size=2)


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return contamination.benchmark_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """Sampling probability and draw of every document under flattened source, language and topic shares."""
    docs = table(spark, root, "documents")
    return mixing.mixed(docs, mixing.text_form(docs["text"]))


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Tokenize every document into shards, then list each document's ids as the shards hold them."""
    path = run_dir(spark, "token_shards")
    token_shards.write_shards(table(spark, root, "documents"), path, token_shards.default_tokenizer())
    return token_shards.read_documents(spark, path).withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from fitting."""
    docs = table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.identify(docs, language.language_samples(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = sanitisation.personal_data(table(spark, root, "documents"))
    listed = "array_join(transform(filter(spans, x -> {}), x -> concat_ws(':', x.kind, x.start, x.end)), ',')"
    counts = [F.expr(f"size(filter(spans, x -> x.kind = '{k}'))").cast("long").alias(f"n_{k}") for k in sanitisation.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.expr(listed.format("x.kind <> 'term'")), 256).alias("base_sha256"), F.expr(listed.format("true")).alias("spans"))


def licence_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.licence_notices(table(spark, root, "documents"))
    return found.withColumnsRenamed({"n_phrases": "n_base", "phrase_labels": "base_labels"})


def page_rules(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block for every page, by its URL or one that leads to the same page."""
    return url_rules.page_verdicts(table(spark, root, "pages"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the three-line passages that stand in an earlier one."""
    return line_windows.without_repeated_windows(table(spark, root, "documents"))


def half_replaced_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of its text with the second half taken from the next one."""
    docs = table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))

    def compare(pairs: DataFrame) -> list:
        n = F.char_length("text")
        half = F.floor(n / 2).cast("int")
        edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
        edited_fingerprint = fingerprints.fingerprint(edited)
        return [
            F.col("doc_id"),
            n.cast("long").alias("n_chars"),
            F.sha2(edited, 256).alias("edited_sha256"),
            F.col("fingerprint"),
            edited_fingerprint.alias("edited_fingerprint"),
            fingerprints.likeness(F.col("fingerprint"), edited_fingerprint).alias("near_edited"),
            fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"),
        ]

    return neighbours.compared_with_next(docs, ["doc_id"], compare, {"fingerprint": fingerprints.fingerprint("text")})


def vector_codes_with_errors(spark: SparkSession, root: str) -> DataFrame:
    """Product codes of all embeddings, with their errors and a digest of the codebooks."""
    coded, codebooks = vector_codes.compressed(table(spark, root, "embeddings"))
    digest = hashlib.sha256(vector_codes.codebook_text(codebooks).encode()).hexdigest()
    return vector_codes.with_label_error(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies cover every document, and how usual their links are in the corpus."""
    found = alignment.aligned_tokens(table(spark, root, "documents"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_agreement(found.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
