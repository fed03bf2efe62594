"""Removal of template lines that recur across documents: menus, notices, licence lines, repeated passages.

Lines are sorted into trees of fixed depth: by their number of tokens, then by the
tokens at a few places.  The first tree looks at the leading tokens, the others at
places spread over the line, so that a variable field hides a line from some trees
only.  The first line of a leaf represents its template; lines of the leaf join it
if most of their tokens are equal to it place by place.  Tokens with a digit count as
a field in lines that are mostly words.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.llm.shared import saved

FIELD = "<*>"
SPACE = r"[\x20\x09-\x0D]+"
#: The start of a token without a digit, up to its first letter.
LETTER = r"(?<![^ ])[^ \p{L}]*+\p{L}"
#: One in so many tokens may differ between similar lines.
DIFFERENT = 5
#: Trees besides the one of leading tokens, and places that each looks at.
TREES, PLACES = 5, 4


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def with_tokens(lines: DataFrame) -> DataFrame:
    """Replace ``line`` by a hash of its tokens; add ``size``, ``words`` and ``tokens``.  Blank lines go.

    ``words`` counts the tokens with a letter and no digit; in lines without digits, where
    it only matters whether there are any, a line with a letter has words only.  Tokens
    with a digit are all the same field if at least half of the tokens are words.  Rows
    of numbers keep their own tokens, or all tables would look alike.  ``tokens`` holds
    16 bits of each token's hash, enough to compare two lines place by place.
    """
    plain, masked, words, parts = (F.col(f"_{name}") for name in ("plain", "masked", "words", "parts"))
    other = [F.col(name) for name in lines.columns if name != "line"]
    trimmed = lines.select(*other, F.btrim("line", F.lit(" \t\n\x0b\x0c\r")).alias("_plain")).where(plain != "")
    uneven = reduce(lambda a, b: a | b, (F.contains(plain, F.lit(c)) for c in ("  ", "\t", "\r", "\x0b", "\x0c")))
    even = trimmed.select(*other, F.when(uneven, F.regexp_replace(plain, SPACE, " ")).otherwise(plain).alias("_plain"))
    digits = plain.rlike("[0-9]")
    split = even.select(*other, plain, F.when(digits, F.regexp_replace(plain, "[^ ]*[0-9][^ ]*", FIELD)).alias("_masked")).select(
        *other, plain, F.regexp_count(masked, F.lit(LETTER)).alias("_words"), F.split(F.coalesce(masked, plain), " ").alias("_parts"))
    chosen = F.when(words.isNull() | (2 * words >= F.size(parts)), parts).otherwise(F.split(plain, " "))
    counted = F.coalesce(words, F.when(plain.rlike(r"\p{L}"), F.size(parts)).otherwise(0))
    return split.select(*other, counted.alias("_words"), chosen.alias("_parts")).select(
        *other, F.xxhash64(parts).alias("line"), F.size(parts).alias("size"), words.alias("words"),
        F.transform(parts, lambda t: F.hash(t).bitwiseAND(0xFFFF)).alias("tokens"))


def leaf_keys(tokens: Column) -> Column:
    """The leaf of a line in each tree: a hash of its number of tokens and the tokens at the tree's places.

    From ``PLACES * TREES`` tokens on, no place belongs to two of the spread trees, so
    a line with few different tokens shares a leaf with its template in any case.
    """
    count = F.size(tokens)

    def leaf(tree: int) -> Column:
        places = [F.lit(k) if tree == 0 else F.pmod(F.floor(count * k / PLACES).cast("int") + tree - 1, count) for k in range(PLACES)]
        return F.xxhash64(F.lit(tree), count, *(F.get(tokens, place) for place in places))

    return F.array(*map(leaf, range(TREES + 1)))


def similar(a: Column, b: Column) -> Column:
    """Whether two lines have the same length and differ in at most one of ``DIFFERENT`` places."""
    differing = F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda d: d))
    return (F.size(a) == F.size(b)) & (differing <= F.floor(F.size(a) / DIFFERENT))


def line_templates(lines: DataFrame) -> DataFrame:
    """Which lines belong to the template of another one: line, template (the line that represents it).

    ``lines`` has line and tokens.  Every line is compared with the first line of its
    leaves only, however many lines these have.  It joins the first similar one that
    has no template above it, so all lines of a template are similar to one line.
    """
    keyed = lines.select("line", F.explode(leaf_keys(F.col("tokens"))).alias("key")).repartition("key")
    firsts = keyed.groupBy("key").agg(F.min("line").alias("first"), F.max("line").alias("last")).where("first != last").select("key", "first")
    pairs = saved(keyed.join(firsts, "key").where("line != first").select("line", "first").distinct(), "line-pairs")
    met = pairs.select("line").union(pairs.select("first")).distinct()
    tokens = saved(lines.join(met, "line", "left_semi").groupBy("line").agg(F.first("tokens").alias("tokens")), "line-tokens")
    first = tokens.select(F.col("line").alias("first"), F.col("tokens").alias("first_tokens"))
    near = saved(pairs.join(tokens, "line").join(first, "first").where(similar(F.col("tokens"), F.col("first_tokens"))).select("line", "first"), "line-matches")
    under = near.select(F.col("line").alias("first")).distinct()
    return near.join(under, "first", "left_anti").groupBy("line").agg(F.min("first").alias("template"))


def needed_texts(size: Column, min_tokens: int) -> Column:
    """In how many different texts a line of ``size`` tokens must occur to be a template.

    Two are enough from ``min_tokens`` on.  Shorter lines recur by chance, the more
    so the shorter they are.
    """
    return F.lit(2) + F.pow(F.greatest(F.lit(0), min_tokens - size), F.lit(2))


def without_templates(docs: DataFrame, min_tokens: int = 8) -> DataFrame:
    """Drop lines of ``text`` whose template occurs in a different document too; all columns stay.

    One text keeps its lines of each template, so that nothing is lost entirely;
    exact copies of that text keep them too, since whole copies are not this
    step's concern.  Lines of fewer than ``min_tokens`` tokens must be equal but for
    numbers and occur in more texts, see :func:`needed_texts`; those without any
    word, such as brackets and rules, are layout and stay.  Longer lines with fewer
    words than other tokens must be equal.  A document left without any word goes;
    NULL texts, and texts that had no word before, stay as they are.  Texts count, not
    doc_ids, which may be NULL or repeated.
    """
    split = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    stored = saved(with_tokens(split), "template-lines")
    lines = stored.where((F.col("size") >= min_tokens) | (F.col("words") > 0))
    found = line_templates(lines.where((F.col("size") >= min_tokens) & (2 * F.col("words") >= F.col("size"))).select("line", "tokens"))
    named = lines.drop("tokens").join(found, "line", "left").withColumn("template", F.coalesce("template", "line"))
    texts = named.groupBy("template", "size", "text_key").agg(F.lit(1).alias("one"))
    owners = (texts.groupBy("template", "size").agg(F.min("text_key").alias("owner"), F.count("*").alias("texts"))
              .where(F.col("texts") >= needed_texts(F.col("size"), min_tokens)).select("template", "owner"))
    dropped = (named.join(owners, "template").where("text_key != owner")
               .groupBy("doc_id", "text_key").agg(F.collect_set("line_no").alias("dropped")))

    def rest(parts: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), dropped["dropped"])
        return F.array_join(F.transform(kept, lambda k: F.get(parts, k)), "\n")

    whole = dropped["dropped"].isNull()
    text = F.when(whole, docs["text"]).otherwise(with_value(F.split(docs["text"], "\n"), rest))
    joined = docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["doc_id"]) & (F.xxhash64(docs["text"]) == dropped["text_key"]), "left")
    return joined.where(whole | text.rlike(r"[^\x20\x09-\x0D]")).select(
        *(text.alias("text") if name == "text" else docs[name] for name in docs.columns))
