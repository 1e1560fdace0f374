"""Licence scan of a file tree.

Notices are found by the cosine of sparse TF-IDF vectors: each line, paragraph and whole text with
a word that marks a known notice is compared with the notices, and so is each run of words as long as a notice
around the words that mark it, whatever stands before, after or between its lines. A file without a notice of its own takes the
licence of the nearest directory above it that has a licence file, through joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspace.llm.license_templates import EXTENDED, templates
from tallyspace.llm.storage import materialize

MIN_SIMILARITY = 0.8
# Frequent in prose (``mit`` in German), so a notice is looked for by its other words where these suffice.
_COMMON = set("a an and any are as at be by for from in is it mit not of on or that the this to under with you".split())
_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-_.].*)?$"


def _template_terms() -> tuple[list[tuple[int, str, str, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of the notices, each term's weight, and that of a term no notice has."""
    texts = [(spdx, Counter(re.findall(_TERM, text.lower()))) for spdx, text in templates()]
    found = Counter(term for _, terms in texts for term in terms)
    rarity = {t: math.log((1 + len(texts)) / (1 + n)) + 1 for t, n in found.items()}
    rows = []
    for number, (spdx, terms) in enumerate(texts):
        norm = math.sqrt(sum((n * rarity[t]) ** 2 for t, n in terms.items()))
        rows += [(number, spdx, t, n * rarity[t] / norm) for t, n in terms.items()]
    return rows, rarity, math.log(1 + len(texts)) + 1


def _places(min_similarity: float) -> dict[str, set[tuple[int, int]]]:
    """Terms that mark a notice: ``(words before the term, words of the notice)`` for each.

    Every notice has enough of them that a text without any can't reach ``min_similarity``.
    """
    rows, _, _ = _template_terms()
    weights = [{} for _ in templates()]
    for number, _, term, weight in rows:
        weights[number][term] = weight
    places = {}
    for (_, text), terms in zip(templates(), weights):
        words, rest = re.findall(_TERM, text.lower()), 1.0
        for term in sorted(terms, key=lambda t: (t in _COMMON, -terms[t], t)):
            places.setdefault(term, set()).add((words.index(term), len(words)))
            rest -= terms[term] ** 2
            if rest < min_similarity**2 - 1e-9:
                break
    return places


def _windows(words: str, places: dict[str, set[tuple[int, int]]]) -> Column:
    """The runs of a column of words that have a marking term where a notice has it."""
    known = ", ".join(f"'{t}', array({', '.join(f'struct({a}, {n})' for a, n in sorted(p))})" for t, p in places.items())
    known = F.expr(f"map({known})")
    marks = F.transform(words, lambda w, i: F.when(w.isin(*places), F.struct(w.alias("term"), i.alias("at"))))

    def around(mark: Column) -> Column:
        start = lambda place: F.greatest(mark["at"] - place["col1"], F.lit(0)) + 1
        run = lambda place: F.array_join(F.slice(words, start(place), place["col2"]), " ")
        return F.transform(F.element_at(known, mark["term"]), run)

    return F.flatten(F.transform(F.filter(marks, lambda m: m.isNotNull()), around))


def _can_match(
    words: Column, rarity: dict[str, float], other: float, places: dict[str, set[tuple[int, int]]], min_similarity: float
) -> Column:
    """Whether a passage of these words can reach ``min_similarity``.

    Its cosine to any notice is at most the length of its part in words that notices have, relative to the
    whole. A first test takes all words as rare as those of no notice; the second weighs the notices'
    words. A passage of more than twice the words of the longest notice could only repeat it, and its runs
    of words show that.
    """
    longest = max(length for found in places.values() for _, length in found)
    known = F.filter(words, lambda w: w.isin(list(rarity)))
    others, room = F.size(words) - F.size(known), 1 - min_similarity**2
    weight = F.expr(f"map({', '.join(f'{t!r}, {r!r}D' for t, r in rarity.items())})")

    def part(total: Column, term: Column) -> Column:
        size = F.element_at(weight, term) * F.size(F.filter(known, lambda w: w == term))
        return total + size * size

    length = F.aggregate(F.array_distinct(known), F.lit(0.0), part)
    rough = others * min_similarity**2 <= F.size(known) * F.size(known) * room + 1e-6
    return (F.size(words) <= 2 * longest) & rough & (others * other**2 * min_similarity**2 <= length * room + 1e-6)


def find_notices(files: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(path, license, similarity)`` of the best notice in each file that has one.

    Equal passages of different files are compared once. Ties go to the first licence by name,
    but a text with notices of a licence and of one that extends it is under the latter.
    """
    spark = files.sparkSession
    places = _places(min_similarity)
    marked = f"(?i)(?<![a-z0-9])(?:{'|'.join(re.escape(t) for t in sorted(places))})(?![a-z0-9])"
    text = F.col("text")
    pieces = F.concat(F.split(text, r"\r?\n"), F.split(text, r"\r?\n[ \t]*\r?\n"), F.array(text))
    words = F.regexp_extract_all(F.lower("text"), F.lit(_TERM), 0)
    texts = files.where(text.rlike(marked)).select("path", "text", words.alias("words"))
    found = F.concat(F.filter(pieces, lambda p: p.rlike(marked)), _windows("words", places))
    passages = texts.select("path", F.explode(F.array_distinct(found)).alias("passage"))
    rows, rarity, other = _template_terms()
    passages = passages.withColumn("terms", F.regexp_extract_all(F.lower("passage"), F.lit(_TERM), F.lit(0)))
    passages = passages.where(_can_match(F.col("terms"), rarity, other, places, min_similarity)).select("path", F.sha2("passage", 256).alias("digest"), "passage")
    passages = materialize(passages, "licence-passages")

    known = spark.createDataFrame(rows, "template int, license string, term string, weight double")
    weights = spark.createDataFrame(list(rarity.items()), "term string, rarity double")
    terms = passages.groupBy("digest").agg(F.min("passage").alias("passage")).select(
        "digest", F.explode(F.regexp_extract_all(F.lower("passage"), F.lit(_TERM), 0)).alias("term")
    )
    terms = terms.groupBy("digest", "term").count().join(F.broadcast(weights), "term", "left")
    terms = terms.select("digest", "term", (F.col("count") * F.coalesce("rarity", F.lit(other))).alias("size"))
    terms = materialize(terms, "licence-terms")
    norms = terms.groupBy("digest").agg(F.sqrt(F.sum(F.col("size") ** 2)).alias("norm"))
    products = terms.join(F.broadcast(known), "term").groupBy("digest", "template", "license")
    best = (
        products.agg(F.sum(F.col("size") * F.col("weight")).alias("product"), F.count("*").alias("shared"))
        .where("shared > 1")  # one word said again and again isn't a notice
        .join(norms, "digest")
        .withColumn("similarity", F.round(F.col("product") / F.col("norm"), 6))
        .where(F.col("similarity") >= min_similarity)
        .groupBy("digest")
        .agg(_best(F.struct("license", "similarity")).alias("best"))
    )
    found = passages.join(best, "digest").groupBy("path")
    longer = {short: _best(F.when(F.col("best.license") == long, F.col("best"))) for short, long in EXTENDED.items()}
    found = found.agg(_best(F.col("best")).alias("best"), *[c.alias(short) for short, c in longer.items()])
    extended = [F.when(F.col("best.license") == short, F.col(f"`{short}`")) for short in longer]
    return found.select("path", F.coalesce(*extended, "best").alias("best")).select("path", "best.*")


def _best(notice: Column) -> Column:
    """The most similar notice of a group, of equals the first by name; nulls don't count."""
    order = F.struct((-notice["similarity"]).alias("s"), notice["license"].alias("l"))
    return F.min_by(notice, F.when(notice.isNotNull(), order))


def _folder(path: str) -> Column:
    """The directory of a path, without a slash at the end; the top is the empty string."""
    return F.regexp_replace(F.regexp_replace(path, r"[^/]*$", ""), r"/+$", "")


def scan_licenses(files: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``(path, license, similarity, origin, license_path)``: one row per row of ``files``.

    ``files`` has ``path`` (unique) and ``text``; other columns are ignored. ``origin`` is ``own``
    for a notice in the file itself and ``inherited`` for that of a licence file in the nearest
    directory above; without either, all but ``path`` is null. Null and empty texts have no notice.
    Of several licence files in one directory the most similar counts, then the first by path.
    """
    notices = materialize(find_notices(files, min_similarity), "licence-notices")
    name = F.element_at(F.split("path", "/"), -1)
    folders = notices.where(name.rlike(_LICENSE_FILE)).groupBy(_folder("path").alias("above")).agg(
        F.min_by(F.struct("license", "similarity", F.col("path").alias("license_path")),
                 F.struct(-F.col("similarity"), "path")).alias("inherited")
    )
    places = files.select(_folder("path").alias("folder")).where("folder is not null").distinct()
    parts = F.split("folder", "/")
    depth = F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    above = places.select("folder", parts.alias("parts"), depth).select(
        "folder", "depth", F.array_join(F.slice("parts", 1, F.col("depth")), "/").alias("above")
    )
    nearest = above.join(folders, "above").groupBy("folder").agg(F.max_by("inherited", "depth").alias("inherited"))
    nearest = materialize(nearest, "folder-licences")  # so that a folder of very many files can be split in the join
    own = notices.select("path", F.struct("license", "similarity", F.col("path").alias("license_path")).alias("own"))
    chosen = F.coalesce("own", "inherited")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("inherited").isNotNull(), "inherited")
    rows = files.select("path", _folder("path").alias("folder"))
    return rows.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", chosen["license"].alias("license"), chosen["similarity"].alias("similarity"),
        origin.alias("origin"), chosen["license_path"].alias("license_path"),
    )
