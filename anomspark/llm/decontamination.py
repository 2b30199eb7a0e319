"""Benchmark questions that leaked into documents, also with other numbers, names or units."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from anomspark.llm.common import cut, texts_of

TOKEN = r"[\p{L}\p{N}]+(?:[.,]\p{N}+)*"
# Every digit behind the mark is replaced with the numbers, so no text holds a placeholder of its own.
MARK = "\ue000"
NUMBER, NAME, UNIT = (MARK + kind for kind in "012")
TEMPLATE_TOKEN = rf"(?:[\p{{L}}\p{{N}}]++|{MARK}[012])++(?:[.,](?:\p{{N}}++|{NUMBER})++)*+"
# Units of measure that may follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles mg g kg lb lbs oz gram grams pound pounds "
         "ml l liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
         "week weeks month months year years percent dollar dollars cent cents euro euros pound pounds").split()
MAX_BROADCAST_WINDOWS = 500_000


def template(text: Column, any_place: bool = False) -> Column:
    """Lower-case tokens of a text with placeholders for numbers, names and units.

    A name is a capitalised word that does not begin a sentence, or with
    ``any_place`` every capitalised word.  Each placeholder stands for one
    token, so positions are those of the plain text.
    """
    numbers = F.regexp_replace(text, r"(?<!\p{L})\p{N}+(?:[.,]\p{N}+)*", NUMBER)
    # Looking for the capital or the number first is quicker than looking behind every character.
    before = r"(?<![\p{L}\p{N}])" if any_place else r"(?<=[\p{L}\p{N},;] )"
    names = F.regexp_replace(numbers, rf"(?=\p{{Lu}}){before}\p{{L}}+", NAME)
    units = F.regexp_replace(names, rf"{NUMBER}( ?)(?:{'|'.join(sorted(set(UNITS)))})\b", f"{NUMBER}$1{UNIT}")
    return F.regexp_extract_all(F.lower(units), F.lit(TEMPLATE_TOKEN), F.lit(0))


def plain_tokens(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def readings(text: Column) -> Column:
    """The token lists by which a text is compared: word for word, and as templates with few and with all possible names."""
    return F.array(plain_tokens(text), template(text), template(text, any_place=True))


def _hashed(tokens: str) -> str:
    """Each token hashed once, however many windows it is in."""
    return f"transform({tokens}, t -> xxhash64(t))"


def _windows(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """Position and ``hash`` of every window of ``lengths`` tokens in all readings of each text.

    Each token is hashed once, and a window from the hashes of its tokens.  A
    window that two readings share may be left out of the later one.
    """
    names = ["plain", "few_names", "all_names"]
    tokens = texts.select("doc_id", readings(F.col("text")).alias("readings")).select(
        "doc_id", *(F.expr(_hashed(f"readings[{r}]")).alias(name) for r, name in enumerate(names)))
    # An outer explode keeps Spark from reading every text a second time to filter the short ones.
    starts = F.expr(f"if(size(plain) >= {lengths[0]}, sequence(0, size(plain) - {lengths[0]}), cast(array() as array<int>))")
    placed = tokens.select("*", F.explode_outer(starts).alias("at"))
    hashes = {f"{name}_{n}": f"if(at + {n} <= size({name}), xxhash64({', '.join(f'get({name}, at + {i})' for i in range(n))}), null)"
              for n in lengths for name in names}
    hashed = placed.select("doc_id", "at", *(F.expr(value).alias(name) for name, value in hashes.items()))
    different = [value for n in lengths for value in (
        f"plain_{n}", f"nullif(few_names_{n}, plain_{n})", f"nullif(all_names_{n}, few_names_{n})")]
    return hashed.select("doc_id", "at", F.explode(F.expr(f"array({', '.join(different)})")).alias("hash")).where("hash is not null")


def leaked_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_id_col: str = "item_id", item_text_col: str = "text",
                 window: int = 8, min_share: float = 0.5) -> DataFrame:
    """Documents that hold at least ``min_share`` of a benchmark item, word for word or re-parameterised.

    Documents and items are joined on their windows of ``window`` tokens, both
    word for word and as templates (see ``template``).  A window of a template
    needs at least half its tokens outside placeholders.  Where a template has
    placeholders, the values in the document must fit an item with that
    template: one value of the item always becomes the same value of the
    document.  Only numbers of one digit are free, as they are often equal by
    chance.

    Returns one row per pair found: ``doc_id``, ``item_id`` (the smallest, if
    items have the same template), ``n_tokens`` of the item, ``n_matched`` and
    ``share``.  Clean documents have no row.  Items with fewer tokens than a
    window are compared whole; empty ones and null texts match nothing.  Rows
    without an id are compared like others but cannot be told apart.
    """
    read = benchmark.select(F.col(item_id_col).alias("least_id"), readings(F.col(item_text_col).cast("string")).alias("readings"))
    # Where each value stands first tells which values are equal.
    equal = "transform(readings[0], (v, i) -> if(v rlike '^[0-9]$', i + 1, array_position(readings[0], v)))"
    every = cut(read.where("size(readings[0]) > 0").select(
        "least_id", "readings", F.expr("slice(readings, 2, size(readings))").alias("templates"), F.expr(equal).alias("equal")))
    items = cut(every.groupBy("templates").agg(F.min("least_id").alias("item_id"), F.collect_set("equal").alias("patterns")).withColumn(
        "length", F.least(F.size(F.col("templates")[0]), F.lit(window))))
    lengths = sorted(row[0] for row in items.select("length").distinct().collect()) or [window]
    placeholder = f"in ('{NUMBER}', '{NAME}', '{UNIT}')"
    # A reading that equals the one before in a window adds nothing there.
    part = "slice(readings[r], start + 1, length)"
    useful = f"""r = 0 or ({part} <> slice(readings[r - 1], start + 1, length)
                 and 2 * size(filter({part}, t -> t {placeholder})) <= length)"""
    wanted = cut(every.join(items, "templates").select("item_id", "readings", "length", F.explode(F.expr(
        "sequence(0, size(readings[0]) - length)")).alias("start")).select("*", F.explode(F.expr(
            "sequence(0, size(readings) - 1)")).alias("r")).where(useful).select(
        "item_id", "start", "r", F.expr(
            f"xxhash64(slice({_hashed('readings[r]')}, start + 1, length))").alias("hash")).distinct())
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    texts = texts_of(docs, id_col, text_col)
    hits = _windows(texts, lengths).join(wanted, "hash")
    # The shift between both texts tells apart several copies of an item in one document.
    runs = hits.groupBy("doc_id", "item_id", "r", (F.col("at") - F.col("start")).alias("shift")).agg(
        F.collect_set("start").alias("starts")).join(items, "item_id")
    covered = F.expr("""array_distinct(flatten(transform(starts, s -> sequence(s, s + length - 1))))""")
    runs = runs.withColumn("covered", covered)
    slots = f"if(r = 0, cast(array() as array<int>), filter(covered, p -> get(templates[greatest(r, 1) - 1], p) {placeholder}))"
    runs = cut(runs.select("doc_id", "item_id", "shift", "covered", F.size(F.col("templates")[0]).alias("n_tokens"),
                           F.expr(slots).alias("slots")))

    plain = runs.where("size(slots) = 0")
    filled = runs.where("size(slots) > 0")
    values = texts.join(filled.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", plain_tokens(F.col("text")).alias("found"))
    fits = """exists(patterns, e -> size(array_distinct(transform(slots, p -> struct(get(e, p), get(found, p + shift)))))
                                    = size(array_distinct(transform(slots, p -> get(e, p)))))"""
    fitting = filled.join(values, "doc_id").join(items.select("item_id", "patterns"), "item_id").where(fits).select(*plain.columns)
    matched = plain.unionByName(fitting).groupBy("doc_id", "item_id", "n_tokens").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_matched"))
    return matched.withColumn("share", F.col("n_matched") / F.col("n_tokens")).where(F.col("share") >= min_share)
