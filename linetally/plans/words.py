"""Word jobs over the corpus landing (``text_lines``).

A token is a maximal run of characters other than space, tab, line feed,
carriage return and form feed, after one byte-order mark at the start of a
line is dropped. Tokens compare byte for byte. Every job explodes tokens
inside one scan stage and aggregates with map-side partial aggregation, so
the shuffle carries one row per distinct key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.functions.text import corpus_tokens, strip_bom
from linetally.operators.aggregate import count_by, having_at_least, sum_by
from linetally.operators.joins import join_hubs
from linetally.operators.rank import global_rank, sort_by_key, top_k
from linetally.operators.rows import tokenize
from linetally.operators.sketch import approx_distinct_overall
from linetally.session import checkpoint_dir, scratch_path
from linetally.sinks.text import write_table
from linetally.sources.landing import read_table
from linetally.sources.parsers import text_lines

TOP_WORDS_K = 100


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def token_occurrences(landing: DataFrame) -> DataFrame:
    """One row per token occurrence: ``line_id``, 0-based ``pos``, ``token``."""
    lines = landing.select("line_id", strip_bom("line").alias("line"))
    return tokenize(lines, "line", keep=["line_id"], position="pos").select(
        "line_id", "pos", "token")


def _words(landing: DataFrame, *keep: str) -> DataFrame:
    return landing.select(*keep, F.explode(corpus_tokens("line")).alias("word"))


def word_count(landing: DataFrame) -> DataFrame:
    """Occurrences of every token: ``word``, ``n``."""
    return count_by(_words(landing), "word")


def word_length_histogram(landing: DataFrame) -> DataFrame:
    """Token occurrences per UTF-8 byte length: ``n_bytes``, ``n``."""
    lengths = _words(landing).select(F.octet_length("word").cast("int").alias("n_bytes"))
    return count_by(lengths, "n_bytes")


def sorted_word_ranks(landing: DataFrame) -> DataFrame:
    """Word counts with each word's 1-based position in byte order."""
    return global_rank(word_count(landing), ["word"]).select("word", "n", "rank")


def top_words(landing: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """The ``k`` most frequent tokens, ties broken by byte order."""
    ranked = top_k(word_count(landing), k, [F.col("n").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n")


def approx_top_words(landing: DataFrame, k: int = TOP_WORDS_K) -> DataFrame:
    """The ``k`` most frequent tokens with estimated counts ``n_est``.

    Counts come from the same partially aggregated count as ``word_count``,
    so the estimate is exact and well within any error budget; only the
    k-row heaps of the top-k step leave each task.
    """
    counted = word_count(landing).withColumnRenamed("n", "n_est")
    ranked = top_k(counted, k, [F.col("n_est").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "n_est")


def approx_distinct_words(landing: DataFrame) -> DataFrame:
    """Exact token total and a HyperLogLog estimate of distinct tokens."""
    return _words(landing).agg(
        F.count(F.lit(1)).alias("tokens"),
        approx_distinct_overall("word").cast("long").alias("distinct_words"))


def word_count_by_file(landing: DataFrame) -> DataFrame:
    """Occurrences per source file and token: ``file_name``, ``word``, ``n``."""
    return count_by(_words(landing, "file_name"), ["file_name", "word"])


def word_document_frequency(landing: DataFrame) -> DataFrame:
    """Per token: number of files containing it and total occurrences."""
    per_file = word_count_by_file(landing)
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("long").alias("n"))


def folded_word_count(landing: DataFrame) -> DataFrame:
    """Token counts under the locale-independent full lower-case mapping."""
    folded = _words(landing).select(F.lower("word").alias("word"))
    return count_by(folded, "word")


def _index_word(token: Column | str) -> Column:
    """A token in lower case without the signs around it, such as quotes and full stops."""
    return F.regexp_replace(F.lower(token), r"^[^\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+\z", "")


def word_index(landing: DataFrame) -> DataFrame:
    """For every word, the files that contain it: ``n`` occurrences, and the ``lines`` it is on."""
    found = _words(landing, "file_name", "line_no").withColumn("word", _index_word("word")).where("word != ''")
    # Counted by line first, so that only one row for each line is gathered.
    on_line = found.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return on_line.groupBy("word", "file_name").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("lines"))


def write_word_index(landing: DataFrame, path: str) -> None:
    """Write the index in word order, so that a search skips all parts that cannot hold its word."""
    write_table(sort_by_key(word_index(landing), "word", "file_name"), path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The entries of a word, in any case and with any signs around it, in a written index."""
    (asked,) = spark.range(1).select(_index_word(F.lit(word))).first()
    return spark.read.parquet(path).where(F.col("word") == asked)


def corpus_file_stats(landing: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and last line number.

    One pass over the corpus: an outer explode keeps a single null-token row
    for a line without tokens, so every line is represented. The first
    aggregation is keyed by (file, token) and also carries the line counts;
    the second folds those rows per file, where the number of non-null token
    keys is the number of distinct tokens.
    """
    exploded = landing.select("file_name", "line_no",
                              F.posexplode_outer(corpus_tokens("line")).alias("pos", "word"))
    starts_line = F.col("word").isNull() | (F.col("pos") == 0)
    per_token = exploded.groupBy("file_name", "word").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(starts_line.cast("long")).alias("_lines"),
        F.max("line_no").alias("_max_line_no"))
    return per_token.groupBy("file_name").agg(
        F.sum("_lines").cast("long").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("word").isNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("blank_lines"),
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("_rows"))), F.lit(0))
        .cast("long").alias("tokens"),
        F.count("word").cast("long").alias("distinct_tokens"),
        F.max("_max_line_no").cast("int").alias("max_line_no"))


def clean_lines(landing: DataFrame) -> DataFrame:
    """Corpus lines free of line-end and byte-order marks."""
    return text_lines(landing)


KEYWORDS_K = 10
MIN_PAIR_COUNT = 5


def file_keywords(landing: DataFrame, k: int = KEYWORDS_K) -> DataFrame:
    """The ``k`` words of each file that best tell it from the other files.

    A word scores its occurrences in the file times the logarithm of all files
    over the files that contain it; a word of every file is none. Returns
    ``file_name``, ``rank``, ``word``, ``n`` and ``score``.
    """
    checkpoint_dir(landing.sparkSession)
    counts = word_count_by_file(landing).checkpoint()
    files = counts.select("file_name").distinct().count()
    spread = (counts.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
              .where(F.col("_files") < files))
    scored = join_hubs(counts, spread, "word").withColumn(
        "score", F.col("n") * F.log(F.lit(float(files)) / F.col("_files")))
    best = Window.partitionBy("file_name").orderBy(F.round("score", 9).desc(), "word")
    # Spark applies the limit inside each task first, so few rows of a file travel.
    return (scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("file_name", "rank", "word", "n", "score"))


def word_collocations(landing: DataFrame, min_count: int = MIN_PAIR_COUNT) -> DataFrame:
    """Neighbouring words of a line, and how much more often they meet than by chance.

    ``lift`` compares the occurrences ``n`` of a pair with those expected from how
    often its words stand first and second in any pair. Pairs seen less than
    ``min_count`` times count there but are not returned.
    """
    checkpoint_dir(landing.sparkSession)
    tokens = landing.select(corpus_tokens("line").alias("t")).where(F.size("t") > 1)
    left = F.slice("t", F.lit(1), F.size("t") - 1).alias("first_word")
    right = F.slice("t", F.lit(2), F.size("t") - 1).alias("second_word")
    pairs = tokens.select(left, right).select(
        F.explode(F.arrays_zip("first_word", "second_word")).alias("p")).select("p.*")
    counts = count_by(pairs, ["first_word", "second_word"]).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    firsts = sum_by(counts, "first_word", "n", "_first")
    seconds = sum_by(counts, "second_word", "n", "_second_n")
    often = having_at_least(counts, "n", min_count)
    joined = join_hubs(join_hubs(often, firsts, "first_word"), seconds, "second_word")
    lift = F.col("n") * F.lit(float(total)) / (F.col("_first").cast("double") * F.col("_second_n"))
    return joined.select("first_word", "second_word", "n", lift.alias("lift"))


# Jobs bound to a folder of landing tables.

def run_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count(corpus(spark, base_dir))


def run_word_length_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_length_histogram(corpus(spark, base_dir))


def run_token_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    return token_occurrences(corpus(spark, base_dir))


def run_sorted_word_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return sorted_word_ranks(corpus(spark, base_dir))


def run_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_words(corpus(spark, base_dir))


def run_approx_top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_top_words(corpus(spark, base_dir))


def run_approx_distinct_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_words(corpus(spark, base_dir))


def run_word_count_by_file(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_count_by_file(corpus(spark, base_dir))


def run_word_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_document_frequency(corpus(spark, base_dir))


def run_folded_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return folded_word_count(corpus(spark, base_dir))


def run_corpus_word_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the index to ``linetally-word-index-...`` in the session's shared folder and reads it back."""
    path = scratch_path(spark, "word-index")
    write_word_index(corpus(spark, base_dir), path)
    return spark.read.parquet(path)


def run_corpus_file_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus_file_stats(corpus(spark, base_dir))


def run_read_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_lines(corpus(spark, base_dir))


def run_file_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    return file_keywords(corpus(spark, base_dir))


def run_word_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    return word_collocations(corpus(spark, base_dir))


# Reference SQL (DuckDB) over the landing tables, used by the tests.

_TOKENS_SQL = (r"unnest(regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), "
               r"'[^ \t\n\r\f]+'))")

WORD_COUNT_SQL = f"""
select word, count(*)::bigint as n
from (select {_TOKENS_SQL} as word from text_lines)
group by word
"""

WORD_LENGTH_HISTOGRAM_SQL = f"""
select octet_length(encode(word))::int as n_bytes, count(*)::bigint as n
from (select {_TOKENS_SQL} as word from text_lines)
group by 1
"""

TOKEN_OCCURRENCES_SQL = r"""
select line_id, (generate_subscripts(t, 1) - 1)::int as pos, unnest(t) as token
from (select line_id, regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''),
                                         '[^ \t\n\r\f]+') as t
      from text_lines)
"""

SORTED_WORD_RANKS_SQL = f"""
select word, n, row_number() over (order by word)::bigint as rank
from ({WORD_COUNT_SQL})
"""

TOP_WORDS_SQL = f"""
select rank, word, n from (
  select row_number() over (order by n desc, word)::int as rank, word, n
  from ({WORD_COUNT_SQL}))
where rank <= {TOP_WORDS_K}
"""

WORD_COUNT_BY_FILE_SQL = f"""
select file_name, word, count(*)::bigint as n
from (select file_name, {_TOKENS_SQL} as word from text_lines)
group by file_name, word
"""

WORD_DOCUMENT_FREQUENCY_SQL = f"""
select word, count(distinct file_name)::bigint as files, count(*)::bigint as n
from (select file_name, {_TOKENS_SQL} as word from text_lines)
group by word
"""

CORPUS_FILE_STATS_SQL = r"""
with t as (
  select line_id, file_name, line_no,
         regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^ \t\n\r\f]+') as toks
  from text_lines),
per_file as (
  select file_name, count(*)::bigint as lines,
         sum(case when coalesce(len(toks), 0) = 0 then 1 else 0 end)::bigint as blank_lines,
         sum(coalesce(len(toks), 0))::bigint as tokens, max(line_no)::int as max_line_no
  from t group by file_name),
dist as (
  select file_name, count(distinct w)::bigint as distinct_tokens
  from (select file_name, unnest(toks) as w from t) group by file_name)
select p.file_name, lines, blank_lines, tokens, coalesce(distinct_tokens, 0)::bigint as distinct_tokens,
       max_line_no
from per_file p left join dist d using (file_name)
"""

READ_TEXT_LINES_SQL = r"""
select line_id, file_name, line_no,
       regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') as text
from text_lines
"""
