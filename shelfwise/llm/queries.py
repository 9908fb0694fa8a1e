"""Training-data jobs over a folder of tables: each applies one operator to a whole table.

A job takes the session and the folder, like every job of the library.
Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import chat, cotraining, decontaminate, hard_negatives, kd_shards, language_id, manifest
from shelfwise.llm import mixing, perfect_hash, personal_data, repeats, simhash, token_files
from shelfwise.llm.common import documents
from shelfwise.sources.sinks import run_folder

SHARDS = 40
#: The corpora of the documents by domain; any other source is in the domain "other".
DOMAINS = {
    "crawl": ("src0", "src1", "src2", "src3", "src4", "src5", "src6", "src7"),
    "forum": ("src8", "src9", "src10", "src11"),
    "reference": ("src12", "src13", "src14", "src15", "src16"),
}
#: Target weights: of domains among all, and of languages within the crawl.
MIXTURE = {
    ("crawl",): 0.5,
    ("forum",): 0.15,
    ("reference",): 0.25,
    ("other",): 0.1,
    ("crawl", "en"): 0.55,
    ("crawl", "de"): 0.15,
    ("crawl", "es"): 0.15,
    ("crawl", "fr"): 0.15,
}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_tree() -> dict:
    """The mixture's levels over documents: domain, language, source."""
    domain = F.lit("other")
    for name, sources in DOMAINS.items():
        domain = F.when(F.col("source").isin(*sources), name).otherwise(domain)
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents, and how often, make a corpus of the same size with the target weights?"""
    mixed = mixing.mix(documents(spark, folder), source_tree(), MIXTURE)
    return mixed.select("doc_id", source_tree()["domain"].alias("domain"), "lang", "source", "mix_epoch")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of three-word shingles are linked at up to three bits."""
    return simhash.near_duplicates(documents(spark, folder))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by kind and place."""
    return personal_data.personal_data_report(personal_data.find_personal_data(documents(spark, folder)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out fifth."""
    return language_id.identify_languages(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of the benchmark?"""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontaminate.contamination_report(decontaminate.find_benchmark_words(documents(spark, folder), benchmark))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, which copy of its text stays?"""
    return perfect_hash.exact_duplicates(documents(spark, folder))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents over 40 shards of near-equal bytes, alike documents together."""
    dealt = kd_shards.shard_documents(documents(spark, folder), shards=SHARDS)
    return dealt.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones by co-training."""
    return cotraining.score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def token_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids and report where each one lies in the files."""
    return encoded_boundaries(documents(spark, folder))


def encoded_boundaries(texts: DataFrame, known_words: int = token_files.KNOWN_WORDS) -> DataFrame:
    path, tokenizer = run_folder(texts.sparkSession, "token-files"), tokenizer_file("word_bpe_49k.json")
    return token_files.read_boundaries(token_files.write_tokens(texts, path, tokenizer, known_words=known_words))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations for training and report what the formatted data holds when read back."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    return chat.conversation_digests(chat.read_back(chat.format_conversations(conversations, tokenizer), tokenizer))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every fiftieth vector, searched for among all."""
    return hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 50 == 0)


def proven_documents(texts: DataFrame, edits: Mapping[str, Column], levels: int = manifest.LEVELS) -> DataFrame:
    """Seal all documents in a hash tree by language, and check each one, as ``edits`` leave it, against the root."""
    sealed = manifest.seal(texts, "doc_id", "lang", ("doc_id", "source", "lang", "n_chars", "text"), edits, levels)
    siblings = F.array_join(F.transform("path", lambda s: F.substr(s, F.lit(2))), "")
    return sealed.select(
        F.col("key").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once all passages of 200 bytes that occur elsewhere are cut?"""
    cut = repeats.remove_repeats(documents(spark, folder))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("text", 256).alias("kept_sha256"))
