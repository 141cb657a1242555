"""The text operators applied to whole tables, with the settings used in production.

Each job takes the session and the folder of the tables. Tokenizer files are looked up
in the folder that the environment variable TOKENIZER_DIR names, on every worker.
"""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmeter.llm import conversation_trie, decontamination, lexicon, main_text, near_duplicates, prefix_counts, quality
from fleetmeter.llm import repeated_passages, sequence_packing, token_alignment, token_files, url_rules, wordwise
from fleetmeter.sources.work import stored, work_folder

WORD_TOKENIZER, WORD_VOCABULARY, END_OF_DOCUMENT = "word_bpe_49k.json", 49408, 1
BYTE_TOKENIZER, PIECE_TOKENIZER = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOKEN_LIMIT = 1024
GOOD = 0.7
URL_RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def token_file(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids as an entropy-coded file; list from it where each lies and its checksum."""
    path = work_folder(spark, "tokens")
    docs = table(spark, base, "documents")
    ids = stored(wordwise.encode_documents(docs, tokenizer_file(WORD_TOKENIZER), END_OF_DOCUMENT, width=2), "ids")
    token_files.write_token_file(ids, path, WORD_VOCABULARY, width=2)
    return token_files.read_token_file(spark, path, lambda x: zlib.crc32(x.astype("<u4").tobytes()), "ids_crc32 bigint")


def near_duplicate_classes(spark: SparkSession, base: str) -> DataFrame:
    """The class of near-duplicates of each document, by its smallest doc_id."""
    return near_duplicates.duplicate_classes(table(spark, base, "documents"))


def repeated_passage_cuts(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document, how many go as repeats of earlier documents, and a digest of the rest."""
    docs = table(spark, base, "documents").select("doc_id", "text")
    return repeated_passages.without_repeats(docs, respace=True).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of each web page."""
    return main_text.extract_pages(table(spark, base, "pages")).withColumn("n_chars", F.char_length("text").cast("bigint"))


def token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of each document, whether they exceed the limit, and how many characters fit in it."""
    counted = stored(prefix_counts.count_prefixes(table(spark, base, "documents"), tokenizer_file(BYTE_TOKENIZER)), "prefix-counts")
    return prefix_counts.fit_into(counted, TOKEN_LIMIT).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"), "fit_chars")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether the address of each web page is allowed, and by which rule."""
    return url_rules.judge_urls(table(spark, base, "pages").select("page_id", "url"), url_rules.rule_table(spark, URL_RULES))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of all documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def quality_model(docs: DataFrame, labels: DataFrame) -> quality.Model:
    return quality.learn_quality(docs, labels.where(~held_out()))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, by a model that never saw the held-out labels."""
    docs = table(spark, base, "documents")
    scores = quality.score_documents(docs, quality_model(docs, table(spark, base, "labels")))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def benchmark_quotes(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document is quoted from the benchmark, from which items, and whether that is too much."""
    found = decontamination.quoted_items(table(spark, base, "documents"), table(spark, base, "benchmark"))
    found = found.withColumn("n_hit", decontamination.n_hit())
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * 20 >= F.col("n_words"))).alias("contaminated"))


def word_lexicon(docs: DataFrame) -> tuple[str, str]:
    """The tokenizer's file and a lexicon of the documents' own frequent words for it."""
    path = tokenizer_file(WORD_TOKENIZER)
    return path, lexicon.publish_lexicon(docs.sparkSession, lexicon.frequent_words(docs), path)


def word_tokens(docs: DataFrame) -> DataFrame:
    """Token ids of each document."""
    return lexicon.encode_documents(docs, *word_lexicon(docs))


def n_tokens(ids: str = "ids") -> F.Column:
    return (F.octet_length(ids) / 4).cast("bigint")


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    docs = table(spark, base, "documents")
    return lexicon.round_trip_digests(docs, *word_lexicon(docs))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(table(spark, base, "documents"), tokenizer_file(WORD_TOKENIZER))


def shared_conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """The prefixes that conversations share, and the text they save when each is encoded once."""
    return conversation_trie.conversation_trie(table(spark, base, "conversations"))


def tokenizer_links(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers are linked in each document, and how common those links are."""
    return token_alignment.align_tokenizers(table(spark, base, "documents"), tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))
