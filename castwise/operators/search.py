"""Title and tag search for every searched word at once.

A word matches a media whose lower-cased title contains it as a LIKE pattern ('%' any run,
'_' one character, backslash escapes), or that carries a tag equal to it ignoring case.

Testing every word against every title would be a product of two growing tables. Instead
titles are indexed by their character n-grams (n = 1..3 as the words need, distinct per title): any literal
run of a pattern must occur in a matching title, so each word is joined only to the titles
holding the rarest n-gram of its longest literal run, and the LIKE test then decides
exactly. N-grams that no word has are left out before any title is shuffled. Words without a literal character (empty, or wildcards only) use the empty gram,
which every title holds; their output is every title anyway.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castwise.functions import fold, like_pattern

GRAM = 3

# Separators of literal runs in a word: escape pairs (conservatively), a trailing
# backslash, and the two wildcards.
_RUN_SPLIT = r"(?s)\\.|\\$|[%_]"


def search_words(action_log: DataFrame) -> DataFrame:
    """Distinct non-null words of search commands, exactly as stored."""
    return (action_log.where((F.col("kind") == "search") & F.col("text").isNotNull())
            .select(F.col("text").alias("word")).distinct())


def eligible_media(media: DataFrame) -> DataFrame:
    """Media shown in search: live, or ended and published."""
    return media.where(F.col("end").isNull() | (F.col("published") == F.lit(True)))


# N-grams of the words are told apart by this many hash values while titles are read, so
# the table of values that is broadcast can't grow with the words.
SLOTS = 1 << 18


def _slot(gram: str) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(SLOTS)).cast("int").alias("slot")


def title_index(titles: DataFrame, sizes: set[int], grams: DataFrame) -> DataFrame:
    """(id, gram) for the distinct n-grams of each lower-cased title, n in ``sizes``, plus the empty gram when 0 is
    among them. N-grams that share no hash value with ``grams`` are left out.

    The lookahead matches at every position without using up characters, so one run over a title cuts all its
    n-grams, however long it is. They are made distinct inside their row, before anything is shuffled.
    """
    parts = [F.regexp_extract_all("lt", F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) if n else F.array(F.lit(""))
             for n in sorted(sizes)]
    found = titles.select("id", F.explode(F.array_distinct(F.concat(*parts))).alias("gram"))
    wanted = F.broadcast(grams.select(_slot("gram")).distinct())
    return found.select("id", "gram", _slot("gram")).join(wanted, "slot", "left_semi").select("id", "gram")


def _word_runs(words: DataFrame) -> DataFrame:
    """Per word: its longest literal run and the gram size used for it (klen, 0 to 3)."""
    runs = F.split(fold("word"), _RUN_SPLIT)
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.char_length(r).alias("n"), r.alias("r"))))
    w = words.select("word", longest["r"].alias("run"))
    return w.withColumn("klen", F.least(F.lit(GRAM), F.char_length("run")))


def _word_grams(w: DataFrame) -> DataFrame:
    """Per word: the n-grams of its longest literal run ('' when it has none)."""
    grams = F.expr(
        "CASE WHEN klen = 0 THEN array('') ELSE array_distinct(transform("
        "sequence(1, char_length(run) - klen + 1), i -> substring(run, i, klen))) END")
    return w.select("word", F.explode(grams).alias("gram"))


def _word_keys(word_grams: DataFrame, gram_counts: DataFrame) -> DataFrame:
    """Per word: the rarest of its n-grams. One that was not counted comes first."""
    counted = word_grams.join(gram_counts, "gram", "left").fillna(0, ["cnt"])
    return counted.groupBy("word").agg(F.min_by("gram", F.struct("cnt", "gram")).alias("gram"))


def _title_matches() -> Column:
    """Whether the lower-cased title ``lt`` contains ``word`` as a pattern. Most words have neither wildcards nor
    escapes; for them a plain search does, which compiles no pattern for each row."""
    word = fold("word")
    pattern = F.concat(F.lit("%"), like_pattern(word), F.lit("%"))
    return F.when(F.col("word").rlike(r"[\\%_]"), F.like(F.col("lt"), pattern)).otherwise(F.contains(F.col("lt"), word))


def search_media(action_log: DataFrame, media: DataFrame, attach_media: DataFrame,
                 stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Per searched word: the eligible media whose title contains it or that carry it as a tag.

    ``stage(df, name)``, when given, stores the n-gram chosen for each word. Spark then knows how small that table is
    and broadcasts it where it can, rather than the many n-grams of the titles.
    """
    words = search_words(action_log)
    shown = eligible_media(media).select("id", "title")
    titles = shown.where(F.col("title").isNotNull()).select("id", fold("title").alias("lt"))
    runs = _word_runs(words)
    # The gram sizes the words need: at most four values, so collecting them is bounded.
    sizes = {r[0] for r in runs.select("klen").distinct().collect()} or {GRAM}
    grams = _word_grams(runs)
    # A run shorter than GRAM is its own only n-gram, so only n-grams of full size need counting.
    full = grams.where(F.char_length("gram") == GRAM)
    gram_counts = title_index(titles, {GRAM}, full).groupBy("gram").agg(F.count(F.lit(1)).alias("cnt"))
    keys = _word_keys(grams, gram_counts)
    if stage is not None:
        keys = stage(keys, "word_keys")
    candidates = title_index(titles, sizes, grams).join(keys, "gram").select("word", "id").join(titles, "id")
    by_title = candidates.where(_title_matches()).select("word", "id")

    tags = attach_media.select(fold("tag_name").alias("lw"), F.col("media_id").alias("id")).distinct()
    by_tag = (words.select("word", fold("word").alias("lw")).join(tags, "lw")
              .join(shown.select("id"), "id").select("word", "id"))

    hits = by_title.unionByName(by_tag).distinct()
    return hits.join(shown, "id").select("word", "id", "title")


def search_hit_counts(action_log: DataFrame, media: DataFrame, attach_media: DataFrame,
                      stage: Callable[[DataFrame, str], DataFrame] | None = None) -> DataFrame:
    """Per searched word: how often it was searched (distinct seq) and how many media it finds. ``stage`` is that of
    ``search_media``."""
    searches = (action_log.where((F.col("kind") == "search") & F.col("text").isNotNull())
                .groupBy(F.col("text").alias("word")).agg(F.countDistinct("seq").alias("searches")))
    hits = search_media(action_log, media, attach_media, stage).groupBy("word").agg(
        F.count(F.lit(1)).alias("hits"))
    return (searches.join(hits, "word", "left")
            .select("word", "searches", F.coalesce("hits", F.lit(0)).cast("long").alias("hits")))


# Reference SQL (DuckDB dialect): every word against every eligible media, by brute force.

SEARCH_MEDIA_SQL = r"""
WITH words AS (SELECT DISTINCT text AS word FROM action_log WHERE kind = 'search' AND text IS NOT NULL),
shown AS (SELECT id, title FROM media WHERE "end" IS NULL OR published)
SELECT w.word, m.id, m.title
FROM words w, shown m
WHERE lower(m.title) LIKE '%' || lower(w.word) || '%' ESCAPE '\'
   OR EXISTS (SELECT 1 FROM attach_media a WHERE a.media_id = m.id AND lower(a.tag_name) = lower(w.word))
"""

SEARCH_HIT_COUNTS_SQL = r"""
WITH words AS (SELECT text AS word, COUNT(DISTINCT seq) AS searches FROM action_log
               WHERE kind = 'search' AND text IS NOT NULL GROUP BY text),
shown AS (SELECT id, title FROM media WHERE "end" IS NULL OR published),
hits AS (
  SELECT w.word, m.id FROM words w, shown m
  WHERE lower(m.title) LIKE '%' || lower(w.word) || '%' ESCAPE '\'
     OR EXISTS (SELECT 1 FROM attach_media a WHERE a.media_id = m.id AND lower(a.tag_name) = lower(w.word)))
SELECT w.word, w.searches, (SELECT COUNT(*) FROM hits h WHERE h.word = w.word) AS hits FROM words w
"""
