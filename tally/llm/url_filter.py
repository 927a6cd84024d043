"""Allow or block pages by URL: rules first, then a naive Bayes model of the words in it.

Host names run words together, so names are split with a unigram model: of all
ways to cut a name, the one whose words are likeliest (Viterbi).  Word counts come
from the text of the pages.  Pages that are marked as bad or good, by hand or by a
model that read their text, are the examples: multinomial naive Bayes learns from
them which words of an address speak for blocking, and judges every address, also
of pages that nobody has read.

Pages are folded to distinct addresses (letters of host and path) before anything
is joined, so a busy host costs no more than a quiet one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import ensure_checkpoint_dir

LONGEST_WORD = 20
_MARKUP = re.compile(r"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_text(html: Column) -> Column:
    """What a page says: a line for each element, without scripts, styles and comments."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    return F.regexp_replace(F.regexp_replace(shown, "<[^>]*>", "\n"), r"\s*\n\s*", "\n")


def longest_rule(rules: list[tuple[str, str]], host: Column, path: Column) -> Column:
    """The (rule, verdict) that fits and is longest, else NULL.

    A rule is a host and the start of a path, like ``example.com/en/``; it fits subdomains too.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, rest = rule.partition("/")
        fit = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        fits.append(F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def split_name(name: str, counts: dict[str, int], total: int, longest: int = LONGEST_WORD) -> list[str]:
    """The likeliest words of a name, ``longest`` letters at most; unknown words get less likely with each letter."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(max((best[start][0] + (math.log(counts[word] / total) if (word := name[start:end]) in counts else -math.log(total) - 2.3 * (end - start)), start)
                        for start in range(max(0, end - longest), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def _word_counts(pages: DataFrame, longest: int) -> DataFrame:
    """How often each word of a-z stands in the pages' text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter = Counter()
            for html in batch.column(0):
                seen.update(w for w in re.findall("[a-z]+", _MARKUP.sub(" ", html.as_py() or "").lower()) if len(w) <= longest)
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], names=["word", "n"])

    return pages.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _split_names(names: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """(name, words): each name's letters cut into words."""
    total = (counts.agg(F.sum("n")).first()[0] or 0) + 100
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(longest), F.length("name") - i + 1)), lambda n: F.substring("name", i, n))))
    known = (names.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(counts, "word")
             .groupBy("name").agg(F.collect_list("word").alias("known"), F.collect_list("n").alias("times")))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [split_name(name, dict(zip(known or (), times or ())), total, longest) for name, known, times in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["name", "words"])

    return names.join(known, "name", "left").select("name", "known", "times").mapInArrow(split, "name string, words array<string>")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], longest_word: int = LONGEST_WORD) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html, bad): page_id, host, path, rule, verdict and block_odds.

    ``bad`` marks examples to learn from; it is NULL for all other pages.
    ``rules`` are (rule, "allow" or "block") pairs, a short list.  ``verdict`` is that of the longest rule
    that fits, else block when ``block_odds``, the model's log odds, is over 0.  A
    NULL url or one without ``://`` has an empty host and path and is judged by the
    share of bad pages alone, as are all pages when none is marked; words that no
    marked page has say nothing.  Repeated rows
    are judged alike.  Names are cut into words of ``longest_word`` letters at most.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    named = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "bad")
    letters = F.regexp_extract_all(F.translate(F.concat_ws(" ", "host", "path"), _UPPER, _LOWER), F.lit("([a-z]+)"), F.lit(1))
    named = named.select("*", F.array_join(letters, " ").alias("address"), longest_rule(rules, F.col("host"), F.col("path")).alias("fit")).checkpoint()
    addresses = named.groupBy("address").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).checkpoint()
    parts = addresses.select("*", F.explode(F.split("address", " ")).alias("name"))
    split = _split_names(parts.where("name != ''").select("name").distinct(), _word_counts(pages, longest_word), longest_word)
    words = (parts.join(split, "name").select("address", "bad", "good", F.explode("words").alias("word"))
             .groupBy("address", "bad", "good", "word").agg(F.count("*").alias("times")).checkpoint())
    counts = words.groupBy("word").agg(F.sum(F.col("bad") * F.col("times")).alias("block"), F.sum(F.col("good") * F.col("times")).alias("allow")).where("block + allow > 0")
    block, allow, kinds = counts.agg(F.sum("block"), F.sum("allow"), F.count("*")).first()
    bad, good = addresses.agg(F.sum("bad"), F.sum("good")).first()
    prior = math.log(((bad or 0) + 1) / ((good or 0) + 1)) if bad or good else -1.0
    base = math.log(((allow or 0) + kinds + 1) / ((block or 0) + kinds + 1))
    odds = counts.select("word", (F.log((F.col("block") + 1) / (F.col("allow") + 1)) + base).alias("odds"))
    scores = words.join(odds, "word").groupBy("address").agg((F.sum(F.col("odds") * F.col("times")) + prior).alias("block_odds"))
    judged = named.join(scores, "address", "left").withColumn("block_odds", F.coalesce("block_odds", F.lit(prior)))
    own = F.when(F.col("block_odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "block_odds")
