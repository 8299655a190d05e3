"""Corpus jobs over the tables of a data folder: (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockpulse.llm.collocations import collocations
from dockpulse.llm.decontaminate import benchmark_hits
from dockpulse.llm.exactdup import exact_duplicates
from dockpulse.llm.licences import licence_notices
from dockpulse.llm.mixing import mix_documents, weights_in_turn
from dockpulse.llm.neardup import near_duplicates
from dockpulse.llm.packing import pack_documents
from dockpulse.llm.pii import pseudonymise_documents
from dockpulse.llm.quality import fit_quality, quality_scores
from dockpulse.llm.secrets import find_secrets
from dockpulse.llm.tables import stored
from dockpulse.llm.toxicity import fit_toxicity, toxicity_scores
from dockpulse.llm.urls import judge_urls, rule_table
from dockpulse.sources.appends import create_once
from dockpulse.sources.storage import checkpoint_root
from dockpulse.sources.tables import table_path

#: Verdict, host and path of the rules for crawled pages.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
#: Score from which a document counts as good.
GOOD_QUALITY = 0.3
#: Tokens per training sequence, and bytes of text taken as one token.
SEQUENCE_TOKENS, TOKEN_BYTES = 2048, 4
#: Weights of sources in a mix, given in turn to the sources in order of their names.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(id_col: str = "doc_id"):
    """A fifth of the ids, by checksum, is kept from fitting to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def fitting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").where(~held_out())


def _predictions(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret key of this deployment, made when first asked for and kept under the session's shared folder."""
    path = f"{checkpoint_root(spark)}/dockpulse/keys/pseudonyms"
    create_once(spark, path, token_hex(32))
    return spark.read.text(path).first()[0].encode()


def pseudonymised_documents(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by
    pseudonyms, under the given key or the deployment's own."""
    return pseudonymise_documents(read_table(spark, data_dir, "documents"), key or pseudonym_key(spark))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predictions(toxicity_scores(docs, fit_toxicity(docs, fitting_labels(spark, data_dir))), 0.5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those sharing 80 % of their four-word shingles."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's URL may be used, and by which rule."""
    return judge_urls(read_table(spark, data_dir, "pages"), rule_table(spark, URL_RULES))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in documents."""
    return licence_notices(read_table(spark, data_dir, "documents"))


def packable(docs: DataFrame) -> DataFrame:
    """Length in tokens, source and duplicate cluster (equal texts) of each document."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", F.md5(F.lower(text)).alias("cluster"), F.ceil(F.octet_length(text) / TOKEN_BYTES).alias("n_tokens"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in fixed-length training sequences."""
    return pack_documents(packable(read_table(spark, data_dir, "documents")), SEQUENCE_TOKENS)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those with equal text; the newest (largest id) stays."""
    found = exact_duplicates(read_table(spark, data_dir, "documents"), keep_largest=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    docs = read_table(spark, data_dir, "documents")
    return _predictions(quality_scores(docs, fit_quality(docs, fitting_labels(spark, data_dir))), GOOD_QUALITY)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and spans of the credentials in every document."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes, repeats counted."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    docs = stored(read_table(spark, data_dir, "documents").select("doc_id", "source", words.alias("size")), "mix-sizes")
    mix = mix_documents(docs, weights_in_turn(docs, SOURCE_WEIGHTS))
    return mix.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum("taken").alias("taken")).drop("row")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
