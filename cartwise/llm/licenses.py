"""Licences of files: TF-IDF match of licence texts and headers, then inheritance down the folders.

A licence file is compared as a whole, any other file by its header blocks: the
paragraphs in a row that speak of rights and licences.  Single lines count only
where no block matches.  Each is one sparse TF-IDF vector, as are the templates:
full licence texts, standard headers and short statements.  Terms are weighed by
how many of all files hold them, and the best cosine decides.  A file without a
licence of its own takes that of the licence file of its nearest folder, going
up folder by folder.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.session import freeze

RESERVED = "All rights reserved"
#: Licence -> how files state it in a line.
STATEMENTS: Mapping[str, Sequence[str]] = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache-2.0"),
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "GPL-1.0-or-later": ("GNU General Public License", "GPL"),  # no version is named: any will do
    **{f"{short}-{n}": (f"GNU {name} Public License, version {n}", f"GNU {name} Public License, version {n[0]}",
                        f"{short} version {n[0]}", f"{short}v{n[0]}", f"{short}-{n}", f"{short}-{n}-only",
                        f"{short}-{n}-or-later")
       for short, name, n in (("GPL", "General", "2.0"), ("GPL", "General", "3.0"), ("AGPL", "Affero General", "3.0"),
                              ("LGPL", "Lesser General", "2.1"), ("LGPL", "Lesser General", "3.0"))},
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("BSD 3-Clause License",),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, version 2.0", "MPL-2.0"),
    **{f"CC-{kind}-4.0": (f"CC {kind} 4.0", f"Creative Commons {name} 4.0 International License")
       for kind, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
    RESERVED: ("All rights reserved",),
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""
_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""
_GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
{name} Public License as published by the Free Software Foundation; either version {n} of the License, or (at your
option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} Public
License for more details. You should have received a copy of the GNU {name} Public License along with this program;
if not, {end}"""
_GNU_ENDS = ("see <https://www.gnu.org/licenses/>.", """write to the Free Software Foundation, Inc., 51 Franklin
Street, Fifth Floor, Boston, MA 02110-1301 USA.""")
#: Full texts, one file for each licence.
TEXTS = Path(__file__).with_name("license_texts")

#: A line or block is compared only if it holds one of these.
TRIGGER = r"(?i)licen[sc]e|rights reserved|spdx|permission|redistribut"
#: Paragraphs that hold one of these and follow one another are one block.
LEGAL = TRIGGER + r"|copyright|warrant|free software|endorse|liab"
MIN_COSINE = 0.6
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)(\.[a-z]+)?$"

_SPLIT = r"[^a-z0-9.]+|\.(?=\s|$)"
#: Words of any prose and of any licence; they tell no licence from another.
_IGNORED = """a an and any are as at be for from has have if in is it its may not of on or that the this to was
    which will with you your c copyright file identifier licence licenced license licensed licenses released spdx
    under work""".split()
_COMMENT = r"[ \t]*(?:#|//|--|;|%)"


def _creative_commons(share_alike: str) -> Iterator[tuple[str, str]]:
    """The texts of CC BY and CC BY-NC, which are that of CC BY-SA but for a few passages."""
    start, end = share_alike.index("  b. ShareAlike."), share_alike.index("Section 4 --")
    plain = share_alike[:start] + share_alike[end:]
    for name in ("BY-SA Compatible License", "License Elements"):
        start = plain.index(f". {name} means") - 3
        plain = plain[:start] + plain[plain.index("\n\n", start):]
    plain = plain.replace("-ShareAlike", "")
    yield "CC-BY-4.0", plain
    yield "CC-BY-NC-4.0", (
        plain.replace("Attribution 4.0", "Attribution-NonCommercial 4.0")
        .replace("in part; and", "in part, for NonCommercial purposes only; and")
        .replace("Share Adapted Material.", "Share Adapted Material for NonCommercial purposes only.")
        + "NonCommercial means not primarily intended for or directed towards commercial advantage or monetary "
          "compensation. NonCommercial purposes. Other than for NonCommercial purposes.")


def license_templates() -> list[tuple[str, str]]:
    """Licence and text of every template: statements, standard headers and full texts."""
    full = {p.stem: p.read_text(encoding="utf-8") for p in sorted(TEXTS.glob("*.txt"))}
    affero = full["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    gnu = (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("AGPL-3.0", "Affero General", "3"),
           ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"))
    return [*((name, text) for name, texts in STATEMENTS.items() for text in texts),
            ("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MPL_HEADER),
            *((label, _GNU_HEADER.format(name=name, n=n, end=end)) for label, name, n in gnu for end in _GNU_ENDS),
            *full.items(), ("AGPL-3.0", affero), *_creative_commons(full["CC-BY-SA-4.0"])]


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _SPLIT), lambda t: (t != "") & ~t.isin(_IGNORED))


def _tf(count: Column) -> Column:
    """Repeats count by their logarithm, so that no frequent word outweighs the rest of a long text."""
    return F.log(count) + 1


def _template_table(spark: SparkSession, templates: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [(n, name, text) for n, (name, text) in enumerate(templates)]
    return (spark.createDataFrame(rows, "template int, license string, statement string")
            .select("template", "license", F.explode(_terms(F.col("statement"))).alias("term"))
            .groupBy("template", "license", "term").agg(_tf(F.count(F.lit(1))).alias("tf")))


def term_weights(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``term``, ``idf`` for every template term, counted over all files."""
    vocabulary = [r["term"] for r in templates.select("term").distinct().collect()]
    held = F.array_intersect(F.split(F.lower("text"), _SPLIT), F.lit(sorted(vocabulary)))
    counts = files.select(F.explode(held).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return (templates.select("term").distinct().join(counts, "term", "left")
            .select("term", (F.log((F.lit(files.count()) + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1)
                    .alias("idf")))


def header_blocks(text: Column) -> Column:
    """Paragraphs in a row that speak of rights, each run as one string; the end of a comment ends a paragraph."""
    apart = F.regexp_replace(F.regexp_replace(text, r"\*/|-->", "\n\n"),
                             rf"(?m)^({_COMMENT}[^\n]*\n)(?!{_COMMENT})", "$1\n")
    marked = F.transform(F.split(apart, r"\n[ \t\r]*\n"), lambda p: F.when(p.rlike(LEGAL), p).otherwise("\0"))
    return F.filter(F.split(F.array_join(marked, "\n"), "\0"), lambda b: b.rlike(TRIGGER))


def _compared(files: DataFrame) -> DataFrame:
    """``path``, ``unit``, ``rank``, ``words``: whole licence files (rank 2), header blocks (1) and lines (0)."""
    def ranked(texts: Column, rank: int) -> Column:
        return F.transform(texts, lambda t: F.struct(F.lit(rank).alias("rank"), t.alias("words")))

    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(TRIGGER))
    units = F.concat(ranked(whole, 2), ranked(header_blocks(F.col("text")), 1), ranked(lines, 0))
    return (files.where(F.col("text").rlike(TRIGGER)).select("path", F.inline(units))
            .select("path", F.monotonically_increasing_id().alias("unit"), "rank", "words"))


def stated_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None,
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license``, ``cosine`` for files that state a licence.

    A match of the whole file goes before one of a block, and that before one of
    a line; among equals the best cosine counts.  ``RESERVED`` is given only where
    no licence matches.  Words that no template knows weigh as much as the mean
    template term, so prose that mentions a licence stays below ``min_cosine``.
    """
    table = freeze(_template_table(files.sparkSession, templates or license_templates()), "template_terms")
    idf = freeze(term_weights(files, table), "license_terms")
    other = idf.agg(F.avg("idf")).first()[0]
    weighed = table.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    weighed = freeze(weighed.join(norms, "template").select(
        "template", "license", "term", (F.col("weight") / F.col("norm")).alias("weight")), "templates")

    terms = (_compared(files).select("path", "unit", "rank", F.explode(_terms(F.col("words"))).alias("term"))
             .groupBy("path", "unit", "rank", "term").agg(_tf(F.count(F.lit(1))).alias("tf"))
             .join(F.broadcast(idf), "term", "left")
             .select("path", "unit", "rank", "term", (F.col("tf") * F.coalesce("idf", F.lit(other))).alias("value")))
    terms = freeze(terms, "license_units")
    lengths = terms.groupBy("unit").agg(F.sqrt(F.sum(F.col("value") ** 2)).alias("length"))
    dots = (terms.join(F.broadcast(weighed), "term").groupBy("path", "unit", "rank", "template", "license")
            .agg(F.sum(F.col("value") * F.col("weight")).alias("dot")))
    scored = dots.join(lengths, "unit").withColumn("cosine", F.col("dot") / F.col("length"))
    best = F.struct((F.col("license") != RESERVED).alias("named"), "rank", "cosine", -F.col("template"), "license")
    return (scored.where(F.col("cosine") >= min_cosine).groupBy("path").agg(F.max(best).alias("best"))
            .select("path", "best.license", "best.cosine"))


def _folder(path: Column) -> Column:
    """The folder of a path; the top folder is the empty string."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def inherited_licenses(folders: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each ``folder``: licence and path of the nearest licence file in it or above it."""
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")) \
        .select("folder", "depth", F.array_join(F.slice(parts, 1, F.col("depth")), "/").alias("above"))
    return (above.where((F.col("depth") == 0) | (F.col("above") != ""))
            .join(licensed.withColumnRenamed("folder", "above"), "above")
            .groupBy("folder").agg(F.max_by(F.struct("license", "license_path"), "depth").alias("near"))
            .select("folder", "near.*"))


def file_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per distinct path of ``files`` (``path``, ``text``).

    ``license`` is the file's own statement if it has one, else that of the
    nearest licence file; ``license_path`` tells where it is stated, ``cosine``
    how well.  All three are null if there is none, and for a null path nothing
    is inherited.  Where several licence files share a folder the first path
    counts.  Null and empty texts state nothing.
    """
    files = files.select(F.col("path").cast("string"), F.col("text").cast("string"))
    own = freeze(stated_licenses(files, templates, min_cosine), "stated")
    first = Window.partitionBy("folder").orderBy("path")
    licensed = (own.where(F.col("path").rlike(LICENSE_FILE)).withColumn("folder", _folder(F.col("path")))
                .withColumn("n", F.row_number().over(first)).where("n = 1")
                .select("folder", "license", F.col("path").alias("license_path")))
    paths = files.select("path").distinct().withColumn("folder", _folder(F.col("path")))
    near = freeze(inherited_licenses(paths.select("folder").distinct(), licensed), "inherited")
    stated = own.select("path", F.col("license").alias("own"), "cosine")
    return (paths.join(stated, "path", "left").join(near, "folder", "left")
            .select("path", F.coalesce("own", "license").alias("license"),
                    F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("license_path"))
                    .alias("license_path"), "cosine"))
