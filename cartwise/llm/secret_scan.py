"""Secrets in text: wide candidate search, then a random forest against false positives.

Candidates are values assigned to key-like names, strings in the format of
known keys, and long unbroken strings with a digit in them.  Most are harmless:
checksums, card-like numbers, file names, long words.  A random forest tells
them apart by the candidate's length and kinds of characters, how many of its
letters follow each other as they do in words, how much of it dictionary words
cover, whether it has the format of a known key or of code and placeholders,
the kind of path it lies in, and the words beside it.  It is trained on
labelled findings.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.session import freeze

MIN_CHARS = 12
#: Shortest string with a digit that counts if it stands after an equals sign.
MIN_ASSIGNED_CHARS = 4
KEY_NAMES = r"""(?i:passw(?:or)?d|passphrase|pass(?![a-z])|pwd|secret|token|credential|[_-]key(?![a-z])
    |(?:api|access|private|auth|account|client|master|signing|encryption)key)""".replace("\n    ", "")
KNOWN_KEYS = "|".join((
    r"(?:AKIA|ASIA)[A-Z2-7]{16}(?![A-Za-z0-9])", r"gh[oprsu]_[A-Za-z0-9]{36,}", r"github_pat_\w{22,}",
    r"glpat-[\w-]{20,}", r"xox[abeoprs]-[\w-]{10,}", r"AIza[\w-]{35}", r"[prs]k_(?:live|test)_\w{10,}",
    r"sk-[\w-]{20,}", r"eyJ[\w-]+\.[\w-]+\.[\w-]*",
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]*-----)?"))
_CHAR = "[A-Za-z0-9_+/-]"
#: Groups 1 and 2 are the name and quote before an assigned value; 3, 4 and 5 are candidates.
_FOUND = (
    rf"(?<!{_CHAR})(?:({_CHAR}*?{KEY_NAMES}[\w-]{{0,30}}[\"']?[ \t]{{0,8}}(?:=>|:=|={{1,3}}|:)[ \t]{{0,8}})"
    r"(?:([\"'`])(?!\2)([^\n]+?)(?<!\\)(?=\2)|(?![\"'`]{2})(\S+?)(?=[,;]?(?:\s|\z)))"
    rf"|({KNOWN_KEYS}|(?:(?={_CHAR}{{{MIN_CHARS}}})|(?<==)(?={_CHAR}{{{MIN_ASSIGNED_CHARS}}}))"
    rf"{_CHAR}*[0-9]{_CHAR}*(?:={{1,2}}(?![A-Za-z0-9_+/\"'-]))?))")
#: Characters before and after a candidate in which neighbouring words are looked for.
NEAR_CHARS = 40
#: Frequent words that coverage is measured with, and those that letter pairs are counted in.
DICTIONARY_WORDS, PAIR_WORDS = 300, 5_000
NEIGHBOUR_BUCKETS = 256
TREES, DEPTH, SEED = 30, 8, 7
#: Labelled findings used for training; more are sampled down to about this many.
MAX_FINDINGS = 50_000

#: Parts of paths where strings that look like secrets are mostly harmless.
HARMLESS_PATHS = r"(?i)(test|example|sample|mock|fixture|doc|lock|vendor|dist|min\.)"
#: Values that stand for a secret without being one: empty values, types, variables, calls and fillers.
PLACEHOLDERS = (r"(?i)^(?:null|none|nil|undefined|true|false|str(?:ing)?|int(?:eger)?|bool(?:ean)?|bytes|text|any"
                r"|required|optional|changeme|redacted|x{3,}|\*{3,}|\.{3,}|<.*>|\$\{.*|\$\w+|\{\{.*|%\w+%?"
                r"|[a-z_][\w.]*[(\[].*|(?:self|this|process|config|os|env)\.[\w.]+)[;,)]*$")


class Language(NamedTuple):
    """How the texts around the candidates are written."""

    words: list[str]
    #: A pattern for letters whose next letter follows them more often than one in 26 times.
    pairs: str


def candidates(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``path``, ``start``, ``candidate``, ``before``, ``after`` for every candidate.

    ``start`` counts code points from 0.  The text is cut at its candidates, so
    each is found once with the text around it.  Where a candidate starts is a
    running sum over the short rows of its document, which keeps the work in
    proportion to the text, however many candidates it has.
    """
    # Both ends of each candidate are marked; cutting at the marks gives gaps and candidates in turn.
    text = F.translate(F.coalesce(F.col("text").cast("string"), F.lit("")), "\1\2", "  ")
    pieces = F.split(F.regexp_replace(text, _FOUND, "$1$2\1$3$4$5\2"), "[\1\2]")
    cut = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "path", pieces.alias("pieces"))
    cut = cut.select("row", "doc_id", "path", F.filter("pieces", lambda _, i: i % 2 == 1).alias("found"),
                     F.filter("pieces", lambda _, i: i % 2 == 0).alias("gaps"))
    rows = F.transform("found", lambda c, i: F.struct(
        i.alias("at"), F.length(F.get("gaps", i)).cast("bigint").alias("gap"), c.alias("candidate"),
        F.right(F.get("gaps", i), F.lit(NEAR_CHARS)).alias("before"),
        F.left(F.get("gaps", i + 1), F.lit(NEAR_CHARS)).alias("after")))
    short = cut.select("row", "doc_id", "path", rows.alias("rows")).select("row", "doc_id", "path", F.inline("rows"))
    through = F.sum(F.col("gap") + F.length("candidate")).over(Window.partitionBy("row").orderBy("at"))
    return short.select("doc_id", "path", (through - F.length("candidate")).alias("start"),
                        "candidate", "before", "after")


def language_of(texts: DataFrame) -> Language:
    """The most frequent lower-case words of four letters or more, over all texts, and their letter pairs."""
    words = F.regexp_extract_all(F.col("text"), F.lit(r"(?<![A-Za-z])[a-z]{4,12}(?![A-Za-z])"), F.lit(0))
    counts = texts.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(PAIR_WORDS).collect()
    pairs: Counter[str] = Counter()
    for word, n in rows:
        for pair in map("".join, zip(word, word[1:])):
            pairs[pair] += n
    firsts: dict[str, int] = {}
    for pair, n in pairs.items():
        firsts[pair[0]] = firsts.get(pair[0], 0) + n
    followers = {a: "".join(sorted(p[1] for p, n in pairs.items() if p[0] == a and 26 * n > total))
                 for a, total in sorted(firsts.items())}
    return Language([r["word"] for r in rows[:DICTIONARY_WORDS]],
                    "|".join(f"{a}(?=[{then}])" for a, then in followers.items()) or "(?!)")


def _changes(text: Column) -> Column:
    """How often letters, capitals, digits and other characters follow one another."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        text, "[^A-Za-z0-9]+", "-"), "[0-9]+", "9"), "[A-Z]+", "A"), "[a-z]+", "a")
    return F.length(kinds) - 1


def features(found: DataFrame, language: Language) -> DataFrame:
    """``found`` with the numbers and neighbouring words that the forest looks at."""
    c, n = F.col("candidate"), F.length("candidate")
    covered = n - F.length(F.regexp_replace(F.lower(c), "|".join(language.words) or "(?!)", ""))
    words = F.split(F.lower(F.concat_ws(" ", "before", "after")), r"[^a-z]+")
    last = F.regexp_extract(F.lower(F.coalesce("before", F.lit(""))), r"([a-z]+)[^a-z]*$", 1)
    return found.select(
        "*", n.cast("double").alias("length"), (_changes(c) / n).alias("changes"),
        (F.regexp_count(F.lower(c), F.lit(language.pairs)) / n).alias("familiar"),
        c.rlike(f"^(?:{KNOWN_KEYS})").cast("double").alias("known_format"),
        c.rlike(PLACEHOLDERS).cast("double").alias("placeholder"),
        (covered / n).alias("coverage"), (F.regexp_count(c, F.lit("[0-9]")) / n).alias("digits"),
        (F.regexp_count(c, F.lit("[0-9a-f]")) / n).alias("hex"),
        F.coalesce(F.col("path").rlike(HARMLESS_PATHS), F.lit(False)).cast("double").alias("harmless_path"),
        F.coalesce(F.col("before").rlike(r"[=:]\s*[\"']?$"), F.lit(False)).cast("double").alias("assigned"),
        F.filter(F.concat(words, F.array(F.concat(F.lit("last:"), last))), lambda w: w != "").alias("near"))


def draw_findings(findings: DataFrame, max_findings: int = MAX_FINDINGS, seed: int = SEED) -> DataFrame:
    """About ``max_findings`` labelled rows of ``findings``, drawn by a hash of the row.

    They are written once, as fitting passes over its rows many times.
    """
    rows = findings.where("is_secret is not null and candidate <> ''")
    share = min(1.0, max_findings / max(1, rows.count()))
    return freeze(rows.where(
        F.pmod(F.xxhash64(F.lit(seed), "candidate", "before", "after"), F.lit(1_000_000))
        < int(share * 1_000_000)), "findings")


def train_filter(findings: DataFrame, language: Language, seed: int = SEED) -> PipelineModel:
    """A forest fitted on ``findings``: candidate rows with ``is_secret``, both 0 and 1 among them."""
    numbers = ["length", "changes", "familiar", "known_format", "placeholder", "coverage", "digits", "hex",
               "harmless_path", "assigned"]
    steps = [HashingTF(inputCol="near", outputCol="near_counts", numFeatures=NEIGHBOUR_BUCKETS, binary=True),
             VectorAssembler(inputCols=[*numbers, "near_counts"], outputCol="seen"),
             RandomForestClassifier(featuresCol="seen", labelCol="is_secret", numTrees=TREES, maxDepth=DEPTH,
                                    seed=seed, featureSubsetStrategy="onethird")]
    return Pipeline(stages=steps).fit(features(findings, language).withColumn(
        "is_secret", F.col("is_secret").cast("double")))


def scan_secrets(texts: DataFrame, findings: DataFrame, seed: int = SEED) -> DataFrame:
    """Every candidate in ``texts`` (``doc_id``, ``path``, ``text``) with its verdict.

    Returns ``doc_id``, ``start``, ``candidate``, ``score`` (share of trees for a
    secret) and ``is_secret``.  Null and empty texts have no candidates, a null
    path counts as harmless in no way, and repeated rows are reported as often
    as they occur.  An empty table gives no rows.  Findings of one label only
    give that label to every candidate; without any, all count as secrets.
    """
    drawn = draw_findings(findings, seed=seed)
    labels = [int(r[0]) for r in drawn.select("is_secret").distinct().collect()]
    if len(labels) < 2:
        only = labels[0] if labels else 1
        return candidates(texts).select("doc_id", "start", "candidate", F.lit(float(only)).alias("score"),
                                        F.lit(only == 1).alias("is_secret"))
    language = language_of(texts)
    model = train_filter(drawn, language, seed)
    found = freeze(candidates(texts), "candidates")
    return model.transform(features(found, language)).select(
        "doc_id", "start", "candidate", F.get(vector_to_array("probability"), F.lit(1)).alias("score"),
        (F.col("prediction") == 1).alias("is_secret"))
