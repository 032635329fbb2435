"""Quality rules as one Spark projection: a threshold table over text ratios.

``RULES`` states, per measure, the range a good document stays in.  The table
is compiled into column expressions and evaluated while the text is scanned;
there are no user functions and no shuffle.  Measures are built from arrays
inside the row, so very long texts need no more than their own size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.text import WORD_PATTERN, read_table, words

#: Measure -> smallest and largest value of a document that is kept; None is open.
RULES: Mapping[str, tuple[float | None, float | None]] = {
    "mean_word_chars": (2.0, 20.0),
    "symbols_per_word": (None, 0.2),
    "capital_share": (None, 0.3),
    "words_per_stop_word": (None, 40),
    "duplicate_line_share": (None, 0.5),
    "ellipsis_line_share": (None, 0.3),
    "bullet_line_share": (None, 0.9),
}
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
SYMBOLS = "[#*$%&|<>]"

#: Language (ISO 639-1) -> very frequent function words.
STOP_WORDS: Mapping[str, str] = {
    "en": "the of and to in is that it for with",
    "fr": "le la les de des et un une que en",
    "es": "el los las y por con una del se no",
    "de": "der die das und den von zu mit ein eine",
    "it": "il di che è per non della sono nel gli", "pt": "não uma para com os da em dos ao são",
    "nl": "het een van niet dat zijn voor op te aan", "sv": "och att det som är på för inte av till",
    "da": "og det er på til af ikke som at har", "no": "og det er på til av ikke som å har",
    "fi": "ja on ei että oli se hän mutta myös kun", "pl": "się nie na jest że jak przez w i z",
    "cs": "se na je že v s z jako ale by", "sk": "sa na je že v s z ako ale by",
    "ro": "și în nu la care pe cu este din mai", "hu": "és hogy nem az egy is volt ez csak meg",
    "hr": "je u i da na su za od nije kao", "tr": "ve bir bu için ile çok daha olarak gibi ne",
    "id": "yang dan di dengan untuk dari ini itu pada tidak", "vi": "và của là có không được cho một các người",
    "ru": "и в не на что с по это как он", "uk": "і в не на що з та до це як",
    "bg": "и на да се от за не в че е", "sr": "је у и да се на су за од није",
    "el": "και το η να του της για με την ο", "ar": "في من على أن إلى ما عن التي هذا لا",
    "fa": "و در به از که این را با است آن", "he": "של את על לא הוא זה עם גם כי היא",
    "hi": "के का है में की और से को ने पर",
}
_ALL_STOP_WORDS = sorted({w for listed in STOP_WORDS.values() for w in listed.split()})
#: Letters of the scripts that these languages are written in.
LISTED_LETTERS = r"[\p{IsLatin}\p{IsCyrillic}\p{IsGreek}\p{IsArabic}\p{IsHebrew}\p{IsDevanagari}]"


def has_stop_words(lang: Column, text: Column) -> Column:
    """Whether the language of a text has a list; without a label, whether half of its letters could be of one."""
    return F.when(lang.isNotNull(), F.lower(F.regexp_extract(lang, "^[A-Za-z]*", 0)).isin(*STOP_WORDS)).otherwise(
        2 * F.regexp_count(text, F.lit(LISTED_LETTERS)) >= F.regexp_count(text, F.lit(r"\p{L}")))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _window_hashes(tokens: Column) -> Column:
    """Hash of each run of five words, built from hashes of one, two and four words."""

    def joined(left: Column, right: Column, shift: int) -> Column:
        return F.zip_with(left, F.slice(right, shift + 1, 1 << 30), lambda a, b: F.xxhash64(a, b))

    return _let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda one: _let(
        joined(one, one, 1), lambda two: _let(
            joined(two, two, 2), lambda four: F.slice(joined(four, one, 4), 1, F.size(one) - 4))))


def repeated_window_words(tokens: Column) -> Column:
    """How many words lie in a window of five words that occurs at least twice.

    Windows are told apart by 64-bit hashes.  If all differ the answer is 0.
    Otherwise hashes are sorted with their positions, equal neighbours are the
    repeated windows, and each of these adds the words up to the next one.
    """

    def positions(found: Column) -> Column:
        return F.sort_array(F.transform(
            F.filter(found, lambda x, i: (F.get(found, i - 1)["h"] == x["h"])
                     | (F.get(found, i + 1)["h"] == x["h"])), lambda x: x["i"]))

    def covered(at: Column) -> Column:
        gaps = F.zip_with(at, F.slice(at, 2, 1 << 30),
                          lambda here, after: F.least(after - here, F.lit(5)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(windows: Column) -> Column:
        tagged = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return (F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0)
                .otherwise(_let(_let(tagged, positions), covered)))

    return F.when(F.size(tokens) < 6, 0).otherwise(_let(_window_hashes(tokens), count)).cast("bigint")


def measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition measures of every row, beside its ``doc_id``.

    ``words_per_stop_word`` is null where the language has no list of stop words.
    The language is taken from ``lang``, if ``docs`` has it.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lang = (F.col("lang") if "lang" in docs.columns else F.lit(None)).cast("string")
    base = docs.select(F.col("doc_id"), text.alias("text"), words(text).alias("tokens"), lang.alias("lang"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD_PATTERN))
    tokens = F.col("tokens")

    def share(of: Column, total: Column) -> Column:
        return F.when(total > 0, of / total).otherwise(F.lit(0.0))

    def line_columns(kept: Column) -> Column:
        n = F.size(kept)
        return F.struct(
            n.alias("n"), (n - F.size(F.array_distinct(kept))).alias("dup"),
            F.size(F.filter(kept, lambda x: F.rtrim(x).endswith("...") | F.rtrim(x).endswith("…")))
            .alias("ellipsis"),
            F.size(F.filter(kept, lambda x: F.ltrim(x).substr(1, 1).isin("-", "*", "•")))
            .alias("bullet"))

    counted = base.select(
        "doc_id", F.size(tokens).cast("bigint").alias("n_words"),
        (F.length("text") - F.regexp_count("text", F.lit(r"[\x20\x09-\x0D]"))).cast("bigint")
        .alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("bigint").alias("n_symbols"),
        _let(lines, line_columns).alias("lines"),
        repeated_window_words(tokens).alias("n_repeat_words"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("capitals"),
        F.size(F.filter(tokens, lambda w: w.isin(*_ALL_STOP_WORDS))).alias("stop_words"),
        has_stop_words(F.col("lang"), F.col("text")).alias("listed"))
    n = F.col("n_words")
    return counted.select(
        "doc_id", "n_words", "word_chars", "n_symbols",
        F.col("lines.dup").cast("bigint").alias("n_dup_lines"), "n_repeat_words",
        share(F.col("word_chars"), n).alias("mean_word_chars"),
        share(F.col("n_symbols"), n).alias("symbols_per_word"),
        share(F.col("capitals"), F.col("word_chars")).alias("capital_share"),
        F.when(F.col("listed"), n / (F.col("stop_words") + 1)).alias("words_per_stop_word"),
        *[share(F.col(f"lines.{a}"), F.col("lines.n")).alias(f"{b}_line_share")
          for a, b in (("dup", "duplicate"), ("ellipsis", "ellipsis"), ("bullet", "bullet"))])


def verdict(rules: Mapping[str, tuple[float | None, float | None]] = RULES) -> Column:
    """The threshold table as one boolean column: true when every measure is in its range or null."""
    checks = [F.coalesce(F.col(name).between(F.lit(float("-inf") if low is None else low),
                                             F.lit(float("inf") if high is None else high)), F.lit(True))
              for name, (low, high) in rules.items()]
    out = F.lit(True)
    for check in checks:
        out = out & check
    return out


def apply_rules(docs: DataFrame, rules: Mapping[str, tuple[float | None, float | None]] = RULES
                ) -> DataFrame:
    """Measures and verdict for every row of ``docs`` (columns ``doc_id``, ``text``).

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with more
    than ``MAX_REPEAT_PERCENT`` percent of words in repeated windows; ``kept``
    is false for these, else the verdict of ``rules``.  Null and empty texts
    have no words and fail.  Repeated rows are judged alike.  Columns other than
    these two and ``lang`` are ignored.
    """
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return (measures(docs).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))


def rule_checked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return apply_rules(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RULES)
